"""Brute-force, single-machine reference implementations of the text operators."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations, groupby

from xxhash import xxh64_intdigest


def runs(flags):
    """Return the maximal runs of true flags in span column format."""
    spans, position = [], 0
    for flag, run in groupby(flags):
        run_length = len(list(run))
        if flag:
            spans.append({"start": position, "end": position + run_length})
        position += run_length
    return spans


def find_repeated_bytes(texts, length):
    """Return the spans covered by repeated substrings and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + length] for data in encoded for i in range(len(data) - length + 1)
    )
    results = []
    for data in encoded:
        covered = [False] * len(data)
        for start in range(len(data) - length + 1):
            if counts[data[start : start + length]] > 1:
                covered[start : start + length] = [True] * length
        results.append(
            (
                runs(covered),
                bytes(byte for byte, is_repeat in zip(data, covered) if not is_repeat),
            )
        )
    return results


def find_repeated_windows(rows, length):
    """Return (word count, removed word count, removed spans, remaining text) per (id, text) row."""
    tokenized_docs = [
        (
            float("inf") if doc_id is None else doc_id,
            re.findall(r"[^\x20\x09-\x0D]+", text or ""),
        )
        for doc_id, text in rows
    ]
    min_id_by_window = {}
    for doc_id, words in tokenized_docs:
        for start in range(len(words) - length + 1):
            window = tuple(words[start : start + length])
            min_id_by_window[window] = min(doc_id, min_id_by_window.get(window, doc_id))
    results = []
    for doc_id, words in tokenized_docs:
        covered = [False] * len(words)
        for start in range(len(words) - length + 1):
            if min_id_by_window[tuple(words[start : start + length])] < doc_id:
                covered[start : start + length] = [True] * length
        remaining_text = " ".join(
            word for word, is_repeat in zip(words, covered) if not is_repeat
        )
        results.append((len(words), sum(covered), runs(covered), remaining_text))
    return results


def lower_ascii(text):
    """Lowercase ASCII letters only, treating null as an empty string."""
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def simhash(text, shingle_size=3):
    """Compute the unsigned 64-bit SimHash of a text."""
    words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + shingle_size]).encode(), 42)
        for i in starts
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def partition(nodes, edges):
    """Return the connected components as a set of frozensets."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, components.values()))


def find_near_duplicate_groups(fingerprints, radius):
    """Group distinct fingerprints into connected components by pairwise Hamming distance."""
    distinct = set(fingerprints)
    edges = [
        (a, b)
        for a, b in combinations(distinct, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]
    return partition(distinct, edges)


def compute_contamination(text, items, length):
    """Return a text's word count, matched word count and matching benchmark item ids."""

    def tokenize(value):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(value))

    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        size = min(length, len(item_words))
        ngrams = (
            {tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)}
            if item_words
            else ()
        )
        for start in range(len(words) - size + 1):
            if tuple(words[start : start + size]) in ngrams:
                matched_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )
