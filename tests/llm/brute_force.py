"""Brute-force reference implementations of the operators, and synthetic test data generators."""

import itertools
import math
import random
import re
import string
from collections.abc import Callable
from fractions import Fraction

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate ``n_words`` random words from a small set of syllables."""
    syllables = [
        "an",
        "be",
        "cor",
        "du",
        "él",
        "fi",
        "go",
        "hu",
        "Is",
        "ja",
        "ko",
        "lu",
        "mi",
        "ñe",
        "or",
        "pa",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = generate_text(rng, 1).split()
    return " ".join(words)


def shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_TO_LOWER))
    return (
        {tuple(words[i : i + size]) for i in range(max(len(words) - size, 0) + 1)}
        if words
        else set()
    )


def connected_components(
    ids: list, is_linked: Callable[[int, int], bool]
) -> list[tuple[int, int | None]]:
    """Return each row's degree and the minimum id in its connected component."""
    components = [{row} for row in range(len(ids))]
    degrees = [0] * len(ids)
    for i, j in itertools.combinations(range(len(ids)), 2):
        if is_linked(i, j):
            degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
            if components[i] is not components[j]:
                merged = components[i] | components[j]
                for row in merged:
                    components[row] = merged
    min_ids = [
        min((ids[row] for row in rows if ids[row] is not None), default=None)
        for rows in components
    ]
    return list(zip(degrees, min_ids))


def jaccard_components(
    docs: list[tuple], shingle_size: int, threshold: str
) -> list[tuple]:
    """Return ``(id, n_shingles, n_links, component_id)`` for each ``(id, text)`` row."""
    shingle_sets = [shingles(text, shingle_size) for _, text in docs]
    min_similarity = Fraction(threshold)

    def is_linked(i: int, j: int) -> bool:
        small, large = sorted((shingle_sets[i], shingle_sets[j]), key=len)
        if (
            not small
            or len(small) * min_similarity.denominator
            < len(large) * min_similarity.numerator
        ):
            return False
        overlap = len(small & large)
        return overlap >= min_similarity * (len(small) + len(large) - overlap)

    results = connected_components([doc_id for doc_id, _ in docs], is_linked)
    return [
        (doc_id, len(shingle_set), *result)
        for (doc_id, _), shingle_set, result in zip(docs, shingle_sets, results)
    ]


def is_valid_vector(vector: list | None) -> bool:
    return (
        bool(vector)
        and all(value is not None and math.isfinite(value) for value in vector)
        and any(vector)
    )


def dot(left: list[float], right: list[float]) -> float:
    total = 0.0
    for a, b in zip(left, right, strict=True):
        total += a * b
    return total


def cosine_components(rows: list[tuple], threshold: float) -> list[tuple]:
    """Return ``(id, n_links, component_id, kept)`` for each ``(id, vector, label)`` row."""
    is_valid = [
        is_valid_vector(vector) and label is not None for _, vector, label in rows
    ]

    def is_linked(i: int, j: int) -> bool:
        (_, u, label), (_, v, other_label) = rows[i], rows[j]
        if not (
            is_valid[i] and is_valid[j] and label == other_label and len(u) == len(v)
        ):
            return False
        return (
            u == v
            or dot(u, v) / (math.sqrt(dot(u, u)) * math.sqrt(dot(v, v))) >= threshold
        )

    ids = [row[0] for row in rows]
    return [
        (id_, degree, root, id_ == root)
        for id_, (degree, root) in zip(ids, connected_components(ids, is_linked))
    ]


def nearest(rows: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    """Return each query's top ``k`` by dot product as ``(query_id, rank, id, score)``, given valid ``(id, vector)`` rows."""
    neighbours = []
    for query_id, query in queries:
        scored = sorted(
            (-dot(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        neighbours += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        ]
    return neighbours


def remove_duplicate_substrings(docs: list[tuple], min_length: int) -> list[tuple]:
    """Return ``(id, n_bytes, n_removed, n_spans, kept)`` for each ``(id, text)`` row."""
    docs, first_doc_ids, results = (
        [(doc_id, (text or "").encode()) for doc_id, text in docs],
        {},
        [],
    )
    for doc_id, data in sorted(row for row in docs if row[0] is not None):
        for offset in range(len(data) - min_length + 1):
            first_doc_ids.setdefault(data[offset : offset + min_length], doc_id)
    for doc_id, data in docs:
        removed_mask = bytearray(len(data))
        for offset in range(len(data) - min_length + 1):
            if (
                doc_id is not None
                and first_doc_ids[data[offset : offset + min_length]] < doc_id
            ):
                removed_mask[offset : offset + min_length] = b"\1" * min_length
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                len(data),
                sum(removed_mask),
                len(re.findall(b"\1+", removed_mask)),
                kept_bytes,
            )
        )
    return results
