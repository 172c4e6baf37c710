"""Brute-force reference implementations that compute the operators' expected results."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations

from tests.llm.corpora import sort_rows


def sha256(data: bytes | str) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def to_lowercase_bytes(text: str | None) -> bytes:
    return (text or "").encode().lower()


def copies(rows: list[tuple], select_id=max) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[to_lowercase_bytes(text)].append(doc_id)
    return sort_rows(
        (doc_id, canonical_id, len(doc_ids), is_canonical, sha256(text))
        for text, doc_ids in ids_by_text.items()
        for doc_id, canonical_id, is_canonical in _select_canonical_doc(
            doc_ids, select_id
        )
    )


def shingles(text: str | None) -> frozenset:
    words = to_lowercase_bytes(text).split()
    return frozenset(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def near_copies(rows: list[tuple]) -> list[tuple]:
    shingle_sets = [shingles(text) for _, text in rows]
    labels = list(range(len(rows)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (
            labels[i] != labels[j]
            and left
            and 3 * len(left) <= 4 * len(right) <= 6 * len(left)
        ):
            overlap = len(left & right)
            if 100 * overlap >= 75 * (len(left) + len(right) - overlap):
                labels = [
                    labels[i] if label == labels[j] else label for label in labels
                ]
    clusters = defaultdict(list)
    for row_index, label in enumerate(labels):
        clusters[label].append(row_index)
    return sort_rows(
        (doc_id, len(shingle_sets[row_index]), canonical_id, is_canonical)
        for row_indices in clusters.values()
        for row_index, (doc_id, canonical_id, is_canonical) in zip(
            row_indices, _select_canonical_doc([rows[n][0] for n in row_indices], min)
        )
    )


def contamination(rows: list[tuple], benchmark_items: list[tuple]) -> list[tuple]:
    """Return each document's benchmark overlap as ``(doc_id, n_words, n_hit, item_ids)``."""
    word_pattern = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    ngram_index = defaultdict(set)
    for item_id, text in benchmark_items:
        words = word_pattern.findall(to_lowercase_bytes(text))
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[tuple(words[start : start + 10])].add(item_id)
    results = []
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, text in rows:
        words = word_pattern.findall(to_lowercase_bytes(text))
        hit_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        results.append(
            (doc_id, len(words), len(hit_positions), sorted(matched_ids - {None}))
        )
    return sort_rows(results)


def find_repeated_spans(rows: list[tuple], min_length: int = 200) -> list[tuple]:
    """Return ``(doc_id, n_bytes, spans, kept)``, where ``kept`` is the text minus repeated spans."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        t[i : i + min_length] for t in texts for i in range(len(t) - min_length + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        repeat_mask = bytearray(len(text))
        for start in range(len(text) - min_length + 1):
            if counts[text[start : start + min_length]] > 1:
                repeat_mask[start : start + min_length] = b"\1" * min_length
        spans = [
            {"start": m.start(), "end": m.end()}
            for m in re.finditer(b"\1+", repeat_mask)
        ]
        retained_bytes = bytes(
            byte for byte, is_repeated in zip(text, repeat_mask) if not is_repeated
        )
        results.append((doc_id, len(text), spans, retained_bytes))
    return sort_rows(results)


def find_secrets(text: str | None) -> list[dict]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    findings = [
        {"kind": kind, "start": match.start(), "end": match.end()}
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding["start"])


def _select_canonical_doc(doc_ids: list, select_id) -> list[tuple]:
    canonical_id = select_id(
        (doc_id for doc_id in doc_ids if doc_id is not None), default=None
    )
    return [
        (doc_id, canonical_id, i == doc_ids.index(canonical_id))
        for i, doc_id in enumerate(doc_ids)
    ]
