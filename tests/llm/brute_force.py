"""Brute-force reference implementations of the corpus operators, for small inputs."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from itertools import combinations, groupby


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def covered_by_repeats(sequences: list, window: int) -> list[list[bool]]:
    """Return a mask per sequence marking elements in a window that occurs more than once across all sequences."""
    window_counts = Counter(
        seq[i : i + window] for seq in sequences for i in range(len(seq) - window + 1)
    )
    masks = []
    for seq in sequences:
        mask, covered_end = [], 0
        for i in range(len(seq)):
            if i + window <= len(seq) and window_counts[seq[i : i + window]] > 1:
                covered_end = i + window
            mask.append(i < covered_end)
        masks.append(mask)
    return masks


def runs(mask: list[bool]) -> list[tuple[int, int]]:
    index_runs = (
        [i for i, _ in group]
        for is_set, group in groupby(enumerate(mask), lambda pair: pair[1])
        if is_set
    )
    return [(indices[0], indices[-1] + 1) for indices in index_runs]


def least_connected(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def similarity_classes(
    texts: dict[int, str | None], shingle_size: int = 5, threshold: float = 0.8
) -> list[tuple]:
    """Cluster texts by Jaccard similarity and return (doc ID, cluster ID, degree, is representative) for each."""
    shingles = {}
    for doc_id, text in texts.items():
        if tokens := words((text or "").lower()):
            shingles[doc_id] = {
                tuple(tokens[i : i + shingle_size])
                for i in range(max(len(tokens) - shingle_size + 1, 1))
            }
    edges = []
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap / (len(shingles[a]) + len(shingles[b]) - overlap) >= threshold:
            edges.append((a, b))
    degrees = Counter(node for edge in edges for node in edge)
    roots = least_connected(texts, edges)
    return [
        (doc_id, roots[doc_id], degrees[doc_id], roots[doc_id] == doc_id)
        for doc_id in texts
    ]


def edit_distance(source, target) -> int:
    row = list(range(len(target) + 1))
    for i, source_item in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_item in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_item != target_item),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def rule_counts(text: str | None) -> tuple:
    """Count words, word characters, symbols, duplicate lines and repeated words, and flag base rule failures."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    n_repeated = sum(covered_by_repeats([tuple(tokens)], 3)[0])
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(tokens) < 50 or 100 * n_repeated > 50 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


class UnigramModel:
    def __init__(self, train_texts: list[str | None]) -> None:
        self.counts = Counter(
            token for text in train_texts for token in self.tokens(text)
        )
        self.total = self.counts.total()

    @staticmethod
    def tokens(text: str | None) -> list[bytes | None]:
        return [*(text or "").encode().lower().split(), None]

    def describe(self, text: str | None) -> tuple:
        """Return the token count, in-vocabulary token count, training token count and log10 probability."""
        counts = [self.counts[token] for token in self.tokens(text)]
        denominator = self.total + 0.1 * (len(self.counts) + 1)
        return (
            len(counts),
            sum(map(bool, counts)),
            self.total,
            sum(math.log10((n + 0.1) / denominator) for n in counts),
        )


class PpmModel:
    """Symbol-by-symbol PPM-C model with exclusion. None is both the start padding and the end-of-text symbol."""

    def __init__(self, train_texts: list[str | None], order: int) -> None:
        self.order = order
        self.followers = defaultdict(Counter)
        for text in train_texts:
            for context, symbol in self.steps(text):
                for start in range(order + 1):
                    self.followers[context[start:]][symbol] += 1

    def steps(self, text: str | None):
        symbols = (*[None] * self.order, *(text or "").encode().lower(), None)
        return (
            (symbols[i - self.order : i], symbols[i])
            for i in range(self.order, len(symbols))
        )

    def probability(self, context: tuple, symbol: int | None) -> float:
        probability, excluded = 1.0, set()
        for start in range(self.order + 1):
            counts = {
                sym: n
                for sym, n in self.followers[context[start:]].items()
                if sym not in excluded
            }
            denominator = sum(counts.values()) + len(counts)
            if symbol in counts:
                return probability * counts[symbol] / denominator
            if counts:
                probability *= len(counts) / denominator
                excluded |= counts.keys()
        return probability / (257 - len(excluded))

    def score(self, text: str | None) -> float:
        return sum(math.log10(self.probability(*step)) for step in self.steps(text))
