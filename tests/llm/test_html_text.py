"""Tests for main text extraction: repetition-only templates, labelled pages and malformed HTML."""

import html
import random
import re
from dataclasses import replace
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from anteroom.llm import corpus, queries
from anteroom.llm.html_text import SECTION_BYTES, extract_main_text
from anteroom.llm.markup import parse_page
from anteroom.llm.page_suffixes import PageSuffixArray
from anteroom.llm.parsed_pages import TokenStream, parse
from tests.events import recorded
from tests.llm.made_up import (
    collect_sorted_by_id,
    pages,
    generate_text,
    replace_random_words,
    load_sample_rows,
)


def to_html_paragraphs(text):
    return "".join(f"<p>{line}</p>" for line in text.split("\n"))


def make_unlabelled_page(site, text):
    """Build a synthetic page with no tag names, class names or links that identify its template."""
    header, sidebar, footer = (generate_text(f"{site}{part}", 9) for part in range(3))
    return (
        f"<html><body><div>{header}</div><table><tr><td>Home<td>{sidebar}</table><div>{to_html_paragraphs(text)}"
        f"</div><div>{footer} {len(text)} {footer}</div></body></html>"
    )


def run_extraction(spark, rows, **options):
    pages_df = pages(spark, [(page_id, *row) for page_id, row in enumerate(rows)])
    return [
        row.text for row in collect_sorted_by_id(extract_main_text(pages_df, **options))
    ]


def make_page_suffix_array(streams):
    """Return the suffix array and page offsets for (tokens, counts towards support) pairs."""
    tokens = np.array([token for page, _ in streams for token in page], np.int64)
    offsets = np.cumsum([0, *(len(page) for page, _ in streams)])
    return (
        PageSuffixArray(
            tokens, offsets, np.array([is_counted for _, is_counted in streams])
        ),
        offsets,
    )


def support(streams, ngram):
    return sum(
        is_counted and bytes(ngram) in bytes(page) for page, is_counted in streams
    )


TOKEN_STREAMS_STRATEGY = st.lists(
    st.tuples(st.lists(st.integers(0, 2), max_size=40), st.booleans()),
    min_size=1,
    max_size=6,
)


@given(streams=TOKEN_STREAMS_STRATEGY, length=st.integers(1, 9))
@settings(deadline=None, database=None, max_examples=300)
def test_suffix_order_lcp_and_ngram_support_match_brute_force(streams, length):
    suffix_array, _ = make_page_suffix_array(streams)
    suffixes = [page[start:] for page, _ in streams for start in range(len(page))]
    ordered = [suffixes[start] for start in suffix_array.starts]
    assert sorted(suffix_array.starts) == list(
        range(len(suffixes))
    ) and ordered == sorted(ordered)
    assert list(suffix_array.shared) == [
        len(commonprefix(pair)) for pair in pairwise([[], *ordered])
    ]

    ngrams = sorted(
        {tuple(suffix[:length]) for suffix in suffixes if len(suffix) >= length}
    )
    actual = [
        (tuple(suffixes[start][:length]), n)
        for start, n in zip(*suffix_array.runs(length))
    ]
    assert actual == [(ngram, support(streams, ngram)) for ngram in ngrams]


@given(
    streams=TOKEN_STREAMS_STRATEGY,
    min_tokens=st.integers(1, 5),
    min_pages=st.integers(2, 4),
)
@settings(deadline=None, database=None, max_examples=300)
def test_maximal_repeats_match_brute_force(streams, min_tokens, min_pages):
    suffix_array, offsets = make_page_suffix_array(streams)
    repeats = {
        (offset + start, offset + end)
        for offset, (page, _) in zip(offsets, streams)
        for start in range(len(page))
        for end in range(start + min_tokens, len(page) + 1)
        if support(streams, page[start:end]) >= min_pages
    }
    maximal = [
        (a, b) for a, b in sorted(repeats) if not {(a - 1, b), (a, b + 1)} & repeats
    ]
    assert list(zip(*suffix_array.maximal_repeats(min_tokens, min_pages))) == maximal


@pytest.mark.parametrize(
    "passage", [list(range(9, 50_009)), [9] * 50_000], ids=["varied", "even"]
)
def test_long_passage_is_single_maximal_repeat(passage):
    suffix_array, _ = make_page_suffix_array(
        [([1, *passage, 2], True), ([3, *passage], True)]
    )
    assert list(zip(*suffix_array.maximal_repeats(6, 2))) == [
        (1, 50_001),
        (50_003, 100_003),
    ]


# Synthetic HTML fragments, some deliberately malformed.
HTML_FRAGMENTS = [
    "<div>",
    "</div>",
    "<h1>",
    "</h1>",
    "<nav>",
    "<a>",
    "<p class='a b'>",
    "<x\xa0y>",
    "<br>",
]
HTML_FRAGMENTS += [
    "<article>",
    "</x\x1cy>",
    "word",
    " é ",
    "\xa0",
    "&#32;",
    "&lt;",
    "\x1c",
    "\n",
    "\0",
]


@given(
    htmls=st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS)).map("".join), min_size=1, max_size=4
    )
)
@settings(deadline=None, database=None, max_examples=300)
def test_blocks_round_trip_through_columnar_format(htmls):
    def normalize(blocks):
        return [
            replace(block, element=block.is_title and block.element.start)
            for block in blocks
        ]

    columns = parse(pa.array(htmls))
    restored = TokenStream(columns["tokens"]).blocks(
        columns["blocks"], columns["elements"]
    )
    assert list(map(normalize, restored)) == [
        normalize(parse_page(page).blocks) for page in htmls
    ]


def test_html_is_read_once_and_sectioned_result_matches_single_suffix_array(
    spark, as_if_large
):
    rng = random.Random(0)
    lines = [generate_text(i, 4 + i) for i in range(12)]
    rows = []
    for i in range(120):
        sampled_lines = [line for j, line in enumerate(lines) if rng.random() < j / 12]
        body = "<article>" * (i % 2) + to_html_paragraphs(
            "\n".join([*sampled_lines, generate_text(-i, 150)])
        )
        rows.append((i, f"http://{i % 5}.example/", body))
    pages_df = corpus.written(pages(spark, rows))
    with recorded(spark) as metrics:
        sectioned_rows = collect_sorted_by_id(
            extract_main_text(pages_df, section_bytes=50_000)
        )
    assert metrics.rows_read("html:string") == len(rows)
    assert not re.search(r"\) Exchange\nInput .*html#", "".join(metrics.plans))
    assert sectioned_rows == collect_sorted_by_id(extract_main_text(pages_df))
    assert sum(row.n_template_blocks for row in sectioned_rows) > len(rows)


@pytest.mark.parametrize("section_bytes", [SECTION_BYTES, 200_000])
def test_removes_host_templates_by_repetition_alone(spark, as_if_large, section_bytes):
    sites = ["big"] * 150 + ["small"] * 2
    texts = [generate_text(i, 60) for i in range(len(sites))]
    texts[1:4] = [texts[0], texts[0], f"{texts[3]}\n{texts[4]}"]
    rows = [
        (
            f"HTTPS://{'www.' * (i % 2)}{site}.example:8/{i}",
            make_unlabelled_page(site, text),
        )
        for i, (site, text) in enumerate(zip(sites, texts))
    ]
    assert run_extraction(spark, rows, section_bytes=section_bytes) == texts


@pytest.mark.parametrize("n_banners, is_template", [(86, True), (78, False)])
def test_template_is_consistent_across_host_sections(spark, n_banners, is_template):
    banner = generate_text("banner", 10)
    texts = [generate_text(i, 24) for i in range(200)]
    page_texts = [f"{banner}\n{text}" for text in texts[:n_banners]] + texts[n_banners:]
    rows = [("http://a.example/", to_html_paragraphs(text)) for text in page_texts]
    assert run_extraction(spark, rows, section_bytes=200_000) == (
        texts if is_template else page_texts
    )


@pytest.mark.parametrize("section_bytes", [SECTION_BYTES, 100])
def test_one_page_per_section_matches_single_section(spark, section_bytes):
    notice = generate_text("notice", 10)
    texts = [generate_text(i, 48) for i in range(12)]
    rows = [
        ("http://a.example/", make_unlabelled_page("a", text)) for text in texts[:2]
    ]
    rows += [
        ("http://b.example/", f"<article>{to_html_paragraphs(article)}<p>{notice}")
        for article in texts[2:]
    ]
    assert run_extraction(spark, rows, section_bytes=section_bytes) == texts


def test_ngrams_rare_in_one_section_count_towards_exact_host_frequency(spark):
    at_threshold = generate_text("enough", 10)
    below_threshold = generate_text("too few", 10)
    texts = [
        generate_text(i, 24) + f"\n{below_threshold}" * (i >= 121) for i in range(200)
    ]
    page_texts = [f"{at_threshold}\n{text}" for text in texts[:80]] + texts[80:]
    rows = [("http://a.example/", to_html_paragraphs(text)) for text in page_texts]
    assert run_extraction(spark, rows, section_bytes=60_000) == texts


@pytest.mark.parametrize("section_bytes", [2**30, 200_000])
def test_duplicate_pages_count_once_across_sections(spark, as_if_large, section_bytes):
    quotation = generate_text("quotation", 10)
    texts = [f"{generate_text(i % 2, 48)}\n{quotation}" for i in range(600)]
    texts += [generate_text(i, 48) for i in range(2, 12)]
    rows = [
        (
            f"http://a.example/{i}",
            f"<nav>{i % 7}</nav><article>{to_html_paragraphs(text)}",
        )
        for i, text in enumerate(texts)
    ]
    assert run_extraction(spark, rows, section_bytes=section_bytes) == texts


def test_repeats_across_hosts_within_page_or_in_duplicates_are_not_template(spark):
    text = "\n".join([generate_text(1, 10)] * 3)
    rows = [
        (f"http://{host}.example/", to_html_paragraphs(text))
        for host in ("a", "a", "a", "b", "c")
    ]
    near_duplicates = [
        replace_random_words(generate_text(2, 100), seed, 1) for seed in range(8)
    ]
    rows += [
        ("http://d.example/", f"<article>{to_html_paragraphs(variant)}")
        for variant in near_duplicates
    ]
    assert run_extraction(spark, rows) == [text] * 5 + near_duplicates


def test_near_duplicate_pages_keep_text_in_any_wrapper_element(spark):
    texts = [
        generate_text(1, 120, 60),
        replace_random_words(generate_text(1, 120, 60), 0, 1),
    ]
    wrappers = ["<main>", "<div role=main>", "<div class=story>", "<div>"]
    rows = [
        (
            f"http://host{i}.example/",
            f"{wrapper}<h1>Title</h1>{to_html_paragraphs(text)}",
        )
        for i, wrapper in enumerate(wrappers)
        for text in texts
    ]
    assert run_extraction(spark, rows) == [f"Title\n{text}" for text in texts] * len(
        wrappers
    )


def test_keeps_main_article_despite_boilerplate_class_names(spark):
    text = generate_text(1, 120)
    comment = f"<div class=comments><article>{generate_text(2, 40)}</article></div>"
    prefixes = [
        '<article class="post has-comments"><h2>Title</h2>',
        '<div class="layout with-sidebar"><article><h2>Title</h2>',
        '<main><h1>Title</h1><article class="post category-social">',
        '<div class="sidebar-left"><article class="comments-open"><h2>Title</h2>',
    ]
    bodies = [
        f"{prefix}{to_html_paragraphs(text)}{comment}</article>{comment}"
        for prefix in prefixes
    ]
    bodies += [
        f"<h1>Title</h1>{to_html_paragraphs(text)}{comment}",
        f"<aside><article>{to_html_paragraphs(text)}",
    ]
    rows = [(f"http://host{i}.example/", body) for i, body in enumerate(bodies)]
    assert run_extraction(spark, rows) == [f"Title\n{text}"] * 5 + [""]


def test_removes_notice_in_every_article_and_keeps_frequent_quotation(spark):
    notice = generate_text(3, 10)
    quotation = generate_text(4, 10)
    texts = [generate_text(10 + i, 48) + f"\n{quotation}" * (i % 2) for i in range(10)]
    bodies = [
        f"<article>{to_html_paragraphs(text)}<div>{notice}</div></article>"
        for text in texts
    ]
    assert (
        run_extraction(spark, [("http://a.example/", body) for body in bodies]) == texts
    )


def test_strips_markup_and_labelled_boilerplate_from_single_pages(spark):
    # Synthetic pages, some deliberately malformed.
    cases = {
        None: "",
        "": "",
        "plain 1 < 2 &amp;lt; &#x41;&eacute; &bogus;": "plain 1 < 2 &lt; Aé &bogus;",
        "<P> a \n\t<b>b</b>c<br>d<p>e</i><!-- <p>no --><ul><li>f<li>g": "a bc\nd\ne\nf\ng",
        "<title>t</title><script>'</p>'</script><style>p{}</style><p title='>'>a<script>x": "a",
        "<header><h1>Site</h1></header><nav>n</nav><main><h1>T</h1><p>a</p><form>f</form></main>"
        "<aside>s</aside><div>unlabelled</div><footer>c": "T\na",
        "<article><header><h1>T</h1><p>by me</header><p>a <a href=x>link</a><div class='ad-box'>"
        "<div>buy</div>now</div><p>b<span class=ad>!</span></article><section id=readerComments>"
        "<article>a comment that is much longer than the article</article>": "T\na link\nb",
        "<body class=has-sidebar><form><div class=with-nav><h1>T</h1><p>a b c</p>"
        "<div role=navigation>n</div><p hidden>h<p style='display: none'>h": "T\na b c",
        "<div><a href=/>Home</a> | <a href=/a>About</a></div><h1>T</h1><div class=entry-content>"
        "<h2 id=related>R</h2>text of it</div><div>odd": "T\nR\ntext of it",
        "<div class=x1>an offer<div class=c-ad4f><div><h1>T</h1><p>me</div><div><p>the story</div>"
        "<p>goes on</div><div class=x2><p>I agree</div></div>": "T\nme\nthe story\ngoes on",
        "<svg><path d='1'/><text>icon</text></svg>a<button>go</button><div class='x": "a",
        "<div>" * 30_000
        + "deep"
        + "</b>" * 30_000
        + "<" * 30_000: "deep"
        + "<" * 30_000,
        "&#" + "9" * 5000 + ";": "\ufffd",
    }
    rows = [(f"http://host{i}.example/", page) for i, page in enumerate(cases)]
    assert run_extraction(spark, rows) == list(cases.values())


def test_handles_nulls_duplicates_long_pages_column_name_collisions_and_empty_input(
    spark,
):
    long_text = generate_text(5, 240_000)
    duplicate_rows = [(1, "u", "<p>b")] * 1500
    pages_df = pages(
        spark,
        [
            (None, None, "<p>a"),
            *duplicate_rows,
            (2, "v", to_html_paragraphs(long_text)),
        ],
    )
    pages_df = pages_df.selectExpr("*", "1 host", "2 section", "3 text")
    assert [row[:3] for row in collect_sorted_by_id(extract_main_text(pages_df))] == [
        *[(1, "u", "b")] * 1500,
        (2, "v", long_text),
        (None, None, "a"),
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_html_extraction_query_returns_article_text_on_sample(spark, sample_dir):
    rows = collect_sorted_by_id(queries.html_extraction(spark, sample_dir))
    for page, row in zip(load_sample_rows(sample_dir, "pages"), rows, strict=True):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        ]
        text = "\n".join(filter(None, blocks))
        assert row[:4] == (page["page_id"], page["url"], text, len(text))
