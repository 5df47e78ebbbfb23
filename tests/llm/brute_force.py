"""Brute-force reference implementations of the operators in plain Python, for small inputs."""

import os
import re
from base64 import b64decode
from collections import Counter
from functools import cache
from hashlib import sha256
from heapq import heappop, heappush
from itertools import combinations, groupby, pairwise
from pathlib import Path

import tiktoken

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def get_ranks_path(name="byte_bpe_50k"):
    return os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.tiktoken")


@cache
def ranks(name="byte_bpe_50k"):
    lines = Path(get_ranks_path(name)).read_bytes().splitlines()
    return {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@cache
def encoding(name="byte_bpe_50k"):
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks(name), special_tokens={}
    )


def token_ids(text, name="byte_bpe_50k"):
    return encoding(name).encode_ordinary(text or "")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return (text or "").encode().lower().decode()


def windows(items, length):
    return [tuple(items[i : i + length]) for i in range(len(items) - length + 1)]


def runs(flags):
    spans, start = [], 0
    for flag, group in groupby(flags):
        size = len(list(group))
        spans += [(start, start + size)] * bool(flag)
        start += size
    return spans


def mark_duplicate_windows(sequences, length):
    """Yield a mask per sequence, in corpus order, of items covered by a previously seen window."""
    seen = set()
    for items in sequences:
        is_duplicate = [False] * len(items)
        for i in range(len(items) - length + 1):
            if (window := items[i : i + length]) in seen:
                is_duplicate[i : i + length] = [True] * length
            seen.add(window)
        yield is_duplicate


def removed_lines(texts, min_lines, min_bytes):
    seen = set()
    for text in texts:
        lines = [line.strip() for line in (text or "").encode().split(b"\n")]
        nonblank_indices = [i for i, line in enumerate(lines) if line]
        removed = set()
        for start in range(len(nonblank_indices)):
            for end in range(
                start + 1, min(start + min_lines, len(nonblank_indices)) + 1
            ):
                run = tuple(lines[i] for i in nonblank_indices[start:end])
                if run in seen and (
                    len(run) == min_lines or sum(map(len, run)) >= min_bytes
                ):
                    stop = (
                        nonblank_indices[end]
                        if end < len(nonblank_indices)
                        else len(lines)
                    )
                    removed.update(range(nonblank_indices[start], stop))
                seen.add(run)
        yield sorted(removed)


def shingles(text, length):
    tokens = words(lower(text))
    return set(windows(tokens, min(length, len(tokens)))) if tokens else set()


def find_connected_components(texts, length, min_jaccard_pct):
    """Label each text with the smallest index in its component, using all-pairs Jaccard."""
    shingle_sets = [shingles(text, length) for text in texts]
    labels = list(range(len(shingle_sets)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and labels[i] != labels[j]:
            n_common = len(a & b)
            if 100 * n_common >= min_jaccard_pct * (len(a) + len(b) - n_common):
                low, high = sorted((labels[i], labels[j]))
                labels = [low if label == high else label for label in labels]
    return labels


def compute_repetition_stats(text, lengths):
    tokens = words(text)

    def get_repeated_ngram_words(length, include_first):
        ngrams = windows(tokens, length)
        counts = Counter(ngrams)
        seen = set()
        covered = set()
        for i, ngram in enumerate(ngrams):
            if ngram in seen or (include_first and counts[ngram] > 1):
                covered.update(range(i, i + length))
            seen.add(ngram)
        return [tokens[i] for i in covered]

    lines = Counter(line for line in (text or "").split("\n") if words(line))
    return {
        "n_words": len(tokens),
        "word_chars": len("".join(tokens)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": lines.total() - len(lines),
        "n_repeat_words": len(get_repeated_ngram_words(3, True)),
        "dup_line_chars": sum(
            (n - 1) * len("".join(words(line))) for line, n in lines.items()
        ),
        "dup_ngram_chars": {
            length: len("".join(get_repeated_ngram_words(length, False)))
            for length in lengths
        },
    }


def contamination(texts, items, length):
    """Yield each text's word spans, per-word match mask and matching benchmark item IDs."""
    word_pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    item_ids_by_ngram = {}
    for item_id, item_text in items:
        if tokens := word_pattern.findall(lower(item_text)):
            for ngram in windows(tokens, min(length, len(tokens))):
                item_ids_by_ngram.setdefault(ngram, set()).add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for text in texts:
        matches = list(word_pattern.finditer(lower(text)))
        hit_mask, item_ids = [False] * len(matches), set()
        for size in ngram_sizes:
            for i, ngram in enumerate(windows([match[0] for match in matches], size)):
                if ngram in item_ids_by_ngram:
                    hit_mask[i : i + size] = [True] * size
                    item_ids |= item_ids_by_ngram[ngram]
        yield [match.span() for match in matches], hit_mask, sorted(
            map(str, item_ids - {None})
        )


def faults(turns):
    """Return the first failed check for each (role, text) turn, or None for a valid turn."""
    seen, turn_faults = set(), []
    for role, text in turns:
        checks = {
            "blank": not words(text),
            "duplicate": (role, text) in seen,
            "truncated": not "".join(words(text)).endswith(tuple(".!?")),
        }
        turn_faults.append(
            next((fault for fault, failed in checks.items() if failed), None)
        )
        seen.add((role, text))
    return turn_faults


def find_min_cost_repair(turns):
    """Return the cost, audit string and turns of the first repair found by uniform-cost search."""
    turn_faults = faults(turns)
    queue = [(0, "", 0, [])]
    visited = set()
    while True:
        cost, audit, pos, repaired = heappop(queue)
        initials = "".join(role[:1] or "?" for role, _ in repaired)
        if not re.fullmatch("s?(ua)*u?", initials) or (pos, initials[-1:]) in visited:
            continue
        if pos == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, repaired
        visited.add((pos, initials[-1:]))
        candidates = [(3, "I", [(role, "")]) for role in ("user", "assistant")]
        if pos < len(turns):
            candidates.append((4, "D", []))
        if pos < len(turns) and turn_faults[pos] in (None, "truncated"):
            penalty, text = 3 * bool(turn_faults[pos]), turns[pos][1]
            candidates.append((penalty, "K", [turns[pos]]))
            candidates += [
                (3 + penalty, "R", [(role, text)]) for role in ("user", "assistant")
            ]
        for edit_cost, edit, added in candidates:
            heappush(
                queue,
                (cost + edit_cost, audit + edit, pos + (edit != "I"), repaired + added),
            )


def sort_turns(rows):
    """Sort (turn, role, text) rows and return their (role, text) pairs."""
    filled = [
        (turn, *(" " if value is None else value for value in fields))
        for turn, *fields in rows
    ]
    filled.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    return [row[1:] for row in filled]


def repair_report(rows):
    """Return a conversation's gap count, fault counts, repair cost, audit string and digest."""
    turns = sort_turns(rows)
    turn_numbers = {row[0] for row in rows} - {None}
    cost, audit, repaired = find_min_cost_repair(turns)
    initials = [role[:1] for role, _ in turns]
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(faults(turns).count, ("blank", "duplicate", "truncated")),
        sum(prev + curr not in ("su", "ua", "au") for prev, curr in pairwise(initials)),
        cost,
        audit,
        sha256(
            "\n".join(f"{role}:{text}" for role, text in repaired).encode()
        ).hexdigest(),
    )
