"""Two interpolated Kneser-Ney bigram models, one per class, with pooled counts for rare n-grams.

Independently fitted models differ most on words seen only once in one class, and that noise outweighs the few
informative words. Here a unigram or bigram gets class-specific counts only if it is *discriminative* (flagged as
``telling`` for words): a likelihood-ratio test finds that its frequency differs between classes. All others use the
pooled counts in both models. A rare bigram ending in a discriminative word is fully discounted, which moves its
mass to the backoff distribution, where that word is well estimated.

The test uses document frequencies because topical words repeat within a document. A word must also pass the test on
its continuation counts, so that near duplicates of one text do not make its words appear discriminative.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    log,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from viewrank.llm.arrays import Ragged, mix64
from viewrank.llm.words import ODD_MULTIPLIER, slice_text_batches, word_hashes
from viewrank.operators.lookup import lookup_join
from viewrank.storage import materialize

CLASSES = ["ordinary", "toxic"]
# Marks both the start and the end of a text.
BOUNDARY_TOKEN = 0
WORD_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
# Latin-1, general and CJK punctuation.
UNICODE_PUNCTUATION_PATTERN = r"[\x{00A0}-\x{00BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
DISCOUNT = 0.75
# Minimum G statistics. Unigrams use p = 0.01; bigrams need more, as they are far more numerous and often duplicated.
UNIGRAM_G_THRESHOLD = 6.63
BIGRAM_G_THRESHOLD = 50.0
BIGRAM_ROW_SCHEMA = "pair long, previous long, word long, toxic boolean, new_pair boolean, new_word boolean"


class BigramTables(NamedTuple):
    """Lookup tables for both models. Value arrays have one row per class and a final column for unseen n-grams.

    P(word | previous) = ``discounted[pair] + backoff[previous] * continuation[word]``.
    """

    words: np.ndarray
    continuation: np.ndarray
    backoff: np.ndarray
    pairs: np.ndarray
    discounted: np.ndarray


class BigramScorer:
    def __init__(self, tables: BigramTables) -> None:
        self._tables = tables
        self._words = pd.Index(tables.words)
        self._pairs = pd.Index(tables.pairs)

    def mean_log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean natural log-likelihood per token, including the end token, with one row per class."""
        tokens, _, bigrams = _extract_bigrams(texts)
        word_idx = self._words.get_indexer(tokens.values)
        bigram_idx = self._pairs.get_indexer(bigrams)
        _, continuation, backoff, _, discounted = self._tables
        probabilities = (
            discounted[:, bigram_idx]
            + backoff[:, np.roll(word_idx, 1)] * continuation[:, word_idx]
        )
        return (
            np.array([tokens.row_sums(row) for row in np.log(probabilities)])
            / tokens.lengths()
        )


def fit_bigrams(sample: DataFrame) -> BigramTables:
    """Fit both models on a sample's ``text`` and boolean ``toxic`` columns. The sample size bounds the table size."""
    words, bigrams = _compute_pooled_counts(sample)

    def apply_discount(name: str) -> Column:
        return greatest(col(name) - col("discount"), lit(0.0))

    totals = [F.sum(name).alias(f"{name}_total") for name in CLASSES]
    backoff_mass = [
        F.sum(col(name) - apply_discount(name)).alias(f"{name}_freed")
        for name in CLASSES
    ]
    context_stats = materialize(bigrams.groupBy("previous").agg(*totals, *backoff_mass))
    discounted = lookup_join(bigrams, context_stats, ["previous"]).select(
        "pair",
        *(
            zeroifnull(try_divide(apply_discount(name), f"{name}_total"))
            for name in CLASSES
        ),
    )

    # At the unigram level, spread the discounted mass uniformly over the vocabulary plus one out-of-vocabulary token.
    stats = (
        words.agg(count("*").alias("vocabulary"), *totals, *backoff_mass)
        .fillna(1)
        .first()
    )
    oov_probs = {
        name: stats[f"{name}_freed"] / (stats.vocabulary + 1) / stats[f"{name}_total"]
        for name in CLASSES
    }
    word_table = words.join(context_stats, col("word") == col("previous")).select(
        "word",
        *(
            apply_discount(name) / stats[f"{name}_total"] + oov_probs[name]
            for name in CLASSES
        ),
        *(
            coalesce(try_divide(f"{name}_freed", f"{name}_total"), lit(1.0))
            for name in CLASSES
        ),
    )
    word_keys, word_values = _collect_lookup_arrays(
        word_table, [*oov_probs.values(), 1.0, 1.0]
    )
    return BigramTables(
        word_keys,
        *np.split(word_values, 2),
        *_collect_lookup_arrays(discounted, [0.0, 0.0]),
    )


def _compute_pooled_counts(sample: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute per-class continuation counts by ``word`` and bigram counts by ``pair``, each with a ``discount``."""

    def per_class(name: str, count_fn: Callable[[str], Column]) -> Column:
        return struct(
            *(zeroifnull(count_fn(label)).alias(label) for label in CLASSES)
        ).alias(name)

    def count_where(condition: Column) -> Callable[[str], Column]:
        return lambda label: count_if(condition & (col("toxic") == (label == "toxic")))

    def sum_counts(name: str) -> Column:
        return per_class(name, lambda label: F.sum(col(name)[label]))

    grouped = (
        sample.select("text", "toxic")
        .mapInArrow(_iter_bigram_batches, BIGRAM_ROW_SCHEMA)
        .groupBy("pair", "previous", "word")
    )
    filters = {
        "tokens": lit(True),
        "pair_texts": col("new_pair"),
        "texts": col("new_word"),
    }
    bigrams = materialize(
        grouped.agg(
            *(per_class(name, count_where(cond)) for name, cond in filters.items())
        )
    )
    contexts = per_class("contexts", lambda label: count_if(col("tokens")[label] > 0))
    # Text length may differ by class, so any toxic ratio between the document, token and bigram ratios is expected.
    sizes = [
        *sample.agg(per_class("texts", count_where(lit(True)))).first(),
        *bigrams.agg(sum_counts("tokens"), contexts).first(),
    ]
    _, token_ratio, context_ratio = ratios = [
        (size.toxic + 1) / (sum(size) + 2) for size in sizes
    ]

    # Larger samples produce more false positives and have enough power for a stricter threshold.
    word_threshold = max(UNIGRAM_G_THRESHOLD, 2 * math.log(1 + min(sizes[0])))
    is_discriminative = (
        least(_g_statistic("texts", ratios), _g_statistic("contexts", ratios))
        >= word_threshold
    )
    words = materialize(
        bigrams.groupBy("word")
        .agg(sum_counts("texts"), contexts)
        .withColumn("telling", is_discriminative)
    )
    flagged = bigrams.join(
        broadcast(words.where("telling").select("word", "telling")), "word", "left"
    )
    is_discriminative_bigram = _g_statistic("pair_texts", ratios) >= BIGRAM_G_THRESHOLD
    discount = (
        when(col("telling") & ~is_discriminative_bigram, float("inf"))
        .otherwise(DISCOUNT)
        .alias("discount")
    )
    word_counts = _class_counts("contexts", col("telling"), context_ratio)
    return (
        words.select("word", lit(DISCOUNT).alias("discount"), *word_counts),
        flagged.select(
            "pair",
            "previous",
            discount,
            *_class_counts("tokens", is_discriminative_bigram, token_ratio),
        ),
    )


def _extract_bigrams(texts: pa.Array) -> tuple[Ragged, np.ndarray, np.ndarray]:
    """Return each text's tokens, preceding tokens and bigram keys. Words are lowercased runs of letters and digits."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), UNICODE_PUNCTUATION_PATTERN, " "
    )
    tokens, offsets = word_hashes(normalized, WORD_SEPARATORS).ended_by(BOUNDARY_TOKEN)
    previous = np.roll(tokens, 1)
    bigrams = previous * ODD_MULTIPLIER + tokens
    return (
        Ragged(tokens.view(np.int64), offsets),
        previous.view(np.int64),
        bigrams.view(np.int64),
    )


def _iter_bigram_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row per token, flagging the first occurrence of each bigram and word in its text."""
    for batch in slice_text_batches(batches):
        tokens, previous, bigrams = _extract_bigrams(batch["text"])
        doc_idx = tokens.owners()
        salt = mix64(doc_idx.view(np.uint64)).view(np.int64)
        is_new_bigram, is_new_word = (
            ~pd.Index(keys + salt).duplicated() for keys in (bigrams, tokens.values)
        )
        columns = [
            bigrams,
            previous,
            tokens.values,
            batch["toxic"].take(doc_idx),
            is_new_bigram,
            is_new_word,
        ]
        yield pa.record_batch(
            columns, ["pair", "previous", "word", "toxic", "new_pair", "new_word"]
        )


def _g_statistic(counts_col: str, baseline_ratios: list[float]) -> Column:
    """Compute the G statistic of a struct of counts against the closest toxic ratio within the baseline range."""
    ordinary, toxic = (col(counts_col)[label] for label in CLASSES)
    total = ordinary + toxic
    expected_ratio = least(
        greatest(toxic / total, lit(min(baseline_ratios))), lit(max(baseline_ratios))
    )
    terms = ordinary * log(ordinary / total / (1 - expected_ratio)), toxic * log(
        toxic / total / expected_ratio
    )
    return 2 * sum(map(zeroifnull, terms))


def _class_counts(
    counts_col: str, is_discriminative: Column, toxic_ratio: float
) -> list[Column]:
    """Return each class's count scaled to the pooled size if ``is_discriminative``, otherwise the pooled count."""
    pooled = sum(col(counts_col)[label] for label in CLASSES)
    return [
        when(is_discriminative, col(counts_col)[label] / ratio)
        .otherwise(pooled)
        .alias(label)
        for label, ratio in zip(CLASSES, (1 - toxic_ratio, toxic_ratio))
    ]


def _collect_lookup_arrays(
    table: DataFrame, defaults: list[float]
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the first column as keys and the rest as value rows, appending ``defaults`` for unseen keys."""
    key_col, *value_cols = names = [f"column_{i}" for i in range(len(table.columns))]
    columns = (
        table.toDF(*names)
        .select(key_col, *(col(name).cast("float") for name in value_cols))
        .toArrow()
    )
    rows = [
        np.append(columns[name].to_numpy(), np.float32(default))
        for name, default in zip(value_cols, defaults)
    ]
    return columns[key_col].to_numpy(), np.array(rows)
