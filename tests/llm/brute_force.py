"""Brute-force reference implementations of the operators. Texts are passed as a dict keyed by document ID."""

import math
import re
import string
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return WORD_PATTERN.findall((text or "").translate(ASCII_LOWER))


def ngrams(tokens: list, size: int) -> list[tuple]:
    return [
        tuple(tokens[start : start + size]) for start in range(len(tokens) - size + 1)
    ]


def shingles(text: str | None, size: int) -> set[tuple]:
    tokens = words(text)
    return set(ngrams(tokens, min(size, len(tokens)))) if tokens else set()


def find_connected_components(ids, edges) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def near_duplicate_groups(texts: dict, size: int) -> dict[int, tuple]:
    """Return each document's shingle count, component ID and keep flag at a Jaccard threshold of 0.8."""
    shingle_sets = {doc_id: shingles(text, size) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and 5 * overlap >= 4 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    return {
        doc_id: (len(shingle_sets[doc_id]), min_id, doc_id == min_id)
        for doc_id, min_id in find_connected_components(shingle_sets, edges).items()
    }


def deduplicate_words(
    texts: dict,
    separator: str = r"\n",
    min_bytes: int = 20,
    passage: int = 50,
    min_count: int = 5,
) -> dict:
    """Remove duplicate blocks and passages in input order and return each document's remaining words."""
    blocks = (
        block for text in texts.values() for block in re.split(separator, text or "")
    )
    counts = Counter(" ".join(WORD_PATTERN.findall(block)).lower() for block in blocks)
    seen, remaining = set(), {}
    for doc_id, text in texts.items():
        tokens, spans = [], []
        for block in re.split(separator, text or ""):
            block_words = WORD_PATTERN.findall(block)
            normalized = " ".join(block_words).lower()
            if block_words and (
                len(normalized.encode()) >= min_bytes or counts[normalized] >= min_count
            ):
                spans.append((len(tokens), len(tokens) + len(block_words)))
            tokens += block_words
        spans += (
            [(start, start + passage) for start in range(len(tokens) - passage + 1)]
            if passage
            else []
        )
        removed_positions = set()
        for start, end in sorted(set(spans)):
            span_text = " ".join(tokens[start:end]).lower()
            if span_text in seen:
                removed_positions.update(range(start, end))
            seen.add(span_text)
        remaining[doc_id] = [
            token
            for position, token in enumerate(tokens)
            if position not in removed_positions
        ]
    return remaining


def compute_contamination_scores(
    texts: dict, items: dict, size: int = 5
) -> dict[tuple, float]:
    """Score each overlapping (document, item) pair by its maximum weighted shingle containment in an item-sized window."""
    tokens_by_item = {
        key: re.findall(r"[^\W_]+", (text or "").lower()) for key, text in items.items()
    }
    item_counts = Counter(
        shingle
        for tokens in set(map(tuple, tokens_by_item.values()))
        for shingle in set(ngrams(tokens, size))
    )
    # Use integer weights so that a score exactly at the threshold is not rounded below it.
    scores = {}
    scale = math.lcm(*item_counts.values())
    for doc_id, text in texts.items():
        tokens = re.findall(r"[^\W_]+", (text or "").lower())
        doc_shingles = ngrams(tokens, size)
        matched_shingles = item_counts.keys() & doc_shingles
        for item_id, item_tokens in tokens_by_item.items():
            if 0 < len(item_tokens) < size and tuple(item_tokens) in ngrams(
                tokens, len(item_tokens)
            ):
                scores[doc_id, item_id] = 1.0
            item_shingles = set(ngrams(item_tokens, size))
            if item_shingles & matched_shingles:
                overlaps = (
                    item_shingles.intersection(
                        doc_shingles[start : start + len(item_tokens) - size + 1]
                    )
                    for start in range(len(doc_shingles))
                )
                max_weight = max(
                    sum(scale // item_counts[shingle] for shingle in overlap)
                    for overlap in overlaps
                )
                scores[doc_id, item_id] = max_weight / sum(
                    scale // item_counts[shingle] for shingle in item_shingles
                )
    return scores


class SequentialContextTree:
    """Reference context-tree weighting (CTW): a bit's probability is the ratio of two weighted block probabilities."""

    def __init__(self, texts, depth: int) -> None:
        self._depth = depth
        self._counts = defaultdict(lambda: [0, 0])
        self._estimates = defaultdict(float)
        self._children = defaultdict(set)
        self._weighted = cache(self._weigh)
        for text in texts:
            for context, prefix, bit in self._decisions(text):
                for start in range(depth + 1):
                    node = (context[start:], prefix)
                    self._estimates[node] += self._log_chance(node, bit)
                    self._counts[node][bit] += 1
                    if start:
                        self._children[node].add((context[start - 1 :], prefix))

    def log10(self, text: str | None) -> float:
        log_prob = sum(
            self._weighted((b"", prefix), context, bit) - self._weighted((b"", prefix))
            for context, prefix, bit in self._decisions(text)
        )
        return log_prob / math.log(10)

    def _decisions(self, text: str | None):
        data = (
            b"\xff" * self._depth
            + (text or "").translate(ASCII_LOWER).encode()
            + b"\xff"
        )
        for position in range(self._depth, len(data)):
            bits = f"{data[position]:08b}"
            for bit_index in range(8):
                yield data[position - self._depth : position], bits[:bit_index], int(
                    bits[bit_index]
                )

    def _log_chance(self, node: tuple, bit: int) -> float:
        counts = self._counts[node]
        return math.log((counts[bit] + 0.5) / (sum(counts) + 1))

    def _weigh(self, node: tuple, context: bytes | None = None, bit: int = 0) -> float:
        """Return the node's weighted log probability, including one extra ``bit`` observed in ``context`` if given."""
        node_log_prob = self._estimates[node] + (
            0 if context is None else self._log_chance(node, bit)
        )
        if len(node[0]) == self._depth:
            return node_log_prob
        path_child = (
            None if context is None else (context[-len(node[0]) - 1 :], node[1])
        )
        children_log_prob = sum(
            self._weighted(child) for child in self._children[node] - {path_child}
        )
        children_log_prob += (
            self._weighted(path_child, context, bit) if path_child else 0
        )
        return max(node_log_prob, children_log_prob) + math.log(
            (1 + math.exp(-abs(node_log_prob - children_log_prob))) / 2
        )
