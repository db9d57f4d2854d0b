"""Brute-force reference implementations of the operators."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def bare_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def find_similarity_clusters(
    texts: list[str | None], threshold: float = 0.8, shingle_size: int = 5
) -> list[tuple]:
    """Cluster texts by Jaccard similarity. Return (index, lowest index in its cluster, link count) for each."""
    inverted_index = defaultdict(list)
    set_sizes = []
    link_counts = Counter()
    parents = list(range(len(texts)))

    def find_root(node: int) -> int:
        return node if parents[node] == node else find_root(parents[node])

    for doc_id, words in enumerate(spaced_words(ascii_lower(text)) for text in texts):
        shingles = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        set_sizes.append(len(shingles))
        for other_id, overlap in Counter(
            other_id for shingle in shingles for other_id in inverted_index[shingle]
        ).items():
            if overlap / (len(shingles) + set_sizes[other_id] - overlap) >= threshold:
                link_counts.update((doc_id, other_id))
                min_root, max_root = sorted((find_root(doc_id), find_root(other_id)))
                parents[max_root] = min_root
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    return [
        (doc_id, find_root(doc_id), link_counts[doc_id]) for doc_id in range(len(texts))
    ]


def dedup_lines(texts: list[str | None], threshold: str = "0.8") -> list[tuple]:
    """Drop near-duplicate lines. Return (index, remaining text, total lines, removed line count) for each text."""
    (numerator, denominator), seen, result = (
        Fraction(threshold).as_integer_ratio(),
        [],
        [],
    )
    for doc_id, text in enumerate(texts):
        lines = [] if text is None else text.split("\n")
        retained_lines = []
        for line in lines:
            words = frozenset(bare_words(line.lower()))
            if not (
                words
                and any(
                    len(words & other) * denominator >= len(words | other) * numerator
                    for other in seen
                )
            ):
                retained_lines.append(line)
            seen.append(words)
        result.append(
            (
                doc_id,
                None if text is None else "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return result


def remove_duplicate_spans(texts: list[str | None], ngram_size: int) -> list[list[str]]:
    """Return each text's words, excluding those covered by an n-gram that occurs in an earlier text."""
    seen, result = set(), []
    for words in map(spaced_words, texts):
        ngrams = [
            tuple(words[i : i + ngram_size]) for i in range(len(words) - ngram_size + 1)
        ]
        duplicate_positions = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(ngram_size)
        }
        result.append(
            [word for i, word in enumerate(words) if i not in duplicate_positions]
        )
        seen.update(ngrams)
    return result


def enumerate_segmentations(
    word: bytes, probabilities: dict[bytes, float]
) -> list[list[bytes]]:
    if not word:
        return [[]]
    prefixes = [
        word[:length]
        for length in range(1, len(word) + 1)
        if word[:length] in probabilities
    ]
    return [
        [prefix, *rest]
        for prefix in prefixes
        for rest in enumerate_segmentations(word[len(prefix) :], probabilities)
    ]


def compute_log10_probability(
    text: str | None, probabilities: dict[bytes, float]
) -> float:
    """Compute the log10 probability of a text by enumerating every segmentation of every word."""
    log_probability = math.log10(probabilities[b""])
    for word in spaced_words(ascii_lower(text)):
        paths = enumerate_segmentations(b" " + word.encode(), probabilities)
        log_probability += math.log10(
            sum(math.prod(map(probabilities.get, path)) for path in paths)
        )
    return log_probability


def allocate_budget(
    sizes: dict, weights: dict, budget: float = 1, max_epochs: float = 3
) -> dict:
    """Allocate the budget by weight, repeatedly capping sources at ``max_epochs`` and redistributing the excess."""
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        remaining_budget, total_weight = budget * sum(sizes.values()) - sum(
            capped.values()
        ), sum(weights[source] for source in uncapped)
        allocations = {
            source: (
                remaining_budget * weights[source] / total_weight if total_weight else 0
            )
            for source in uncapped
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if allocations[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped | allocations
        capped |= newly_capped
