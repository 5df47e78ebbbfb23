"""Synthetic texts and DataFrames for tests."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "\n\nx\n\n",
    "a " * 300,
    "ab" * 400,
    "nul\x00inside \x00 \x1c\x85\xa0  text",
    "İstanbul ΣΑΣ straße 東京 🙂🙂 " * 12,
    "same line\nsame line\r\nsame line\n\n  same line\nsame line\nsame line",
]


def generate_text(seed, n_words, line_words=12):
    """Generate text from random pseudo-words, so any repetition is coincidental."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ré",
        "ß",
        "tu",
        "ven",
        "Zor",
        "qui",
        "ñ",
        "pe",
        "dra",
        "os",
    ]
    parts = []
    for word_number in range(1, n_words + 1):
        parts.append("".join(rng.choices(syllables, k=rng.randint(2, 6))))
        parts.append(" " if word_number % line_words else "\n")
    return "".join(parts[:-1])


def replace_random_words(text, seed, n_changes):
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_changes):
        words[i] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def generate_corpus_with_duplicates(seed, n_texts=60):
    """Generate a shuffled corpus with exact, partial and near duplicates, plus edge cases."""
    rng = random.Random(seed)
    texts = [
        generate_text(rng.random(), rng.randint(20, 200), rng.randint(2, 12))
        for _ in range(8)
    ]
    while len(texts) < n_texts:
        first, second = rng.choices(texts, k=2)
        start, end = sorted(rng.choices(range(len(first) + 1), k=2))
        substring = first[start:end]
        variants = [
            first,
            substring,
            substring * 2,
            f"{second} {substring}",
            replace_random_words(first, start, 1),
        ]
        texts.append(rng.choice(variants))
    texts += EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    return texts


def documents(spark, texts, ids=None):
    """Create a multi-partition documents DataFrame. IDs default to each text's index."""
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    table = pa.table({"doc_id": ids, "text": pa.array(texts, pa.string())})
    return spark.createDataFrame(table).repartition(3)


def pages(spark, rows):
    schema = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def collect_sorted_by_id(df):
    """Collect the rows and sort them by the first column, nulls last."""
    return sorted(df.collect(), key=lambda row: (row[0] is None, row[0]))


def load_sample_rows(folder, table_name):
    table = pq.read_table(f"{folder}/{table_name}.parquet")
    return table.sort_by(table.column_names[0]).to_pylist()


def load_sample_texts(folder):
    return [row["text"] for row in load_sample_rows(folder, "documents")]
