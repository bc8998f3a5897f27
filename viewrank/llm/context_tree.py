"""Text scoring with byte-level context-tree weighting (CTW).

Each byte is modeled as eight binary decisions. Each bit is predicted from the preceding bits of its byte and from
each of its *contexts*, the previous zero to ``depth`` bytes. Every tree node mixes its Krichevsky-Trofimov (KT)
estimate with the prediction of the next longer context, weighted by the likelihood each assigns to the training bits
(Willems, Shtarkov and Tjalkens, "The context-tree weighting method", 1995).

The weights depend only on counts, not on input order. The tree is therefore built level by level by aggregating
the counts of all byte *n-grams* (a byte with its longest context), and it is not updated during scoring.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    exp,
    explode,
    greatest,
    lit,
    log,
    log10,
    log1p,
    shiftright,
    when,
)

from viewrank.llm.arrays import Ragged
from viewrank.llm.counts import count_keys, sum_over_keys
from viewrank.llm.documents import select_document_texts
from viewrank.llm.jobs import materialize_result
from viewrank.llm.words import LOW_BYTE_MASKS, sliding_uint64
from viewrank.storage import materialize

# This byte never occurs in UTF-8. It pads the context before a text and is predicted as the end-of-text marker.
BOUNDARY_BYTE = 0xFF
MAX_DEPTH = 6
NODE_KEY_COLUMNS = ["context", "prefix"]


def score_by_context_tree(
    docs: DataFrame, training_filter: Column, depth: int = 4
) -> DataFrame:
    """Compute each document's ``n_bytes`` (including the end marker), log10 probability ``score`` and ``bits_per_byte``.

    ASCII letters are lowercased. A null or empty text is scored on its end marker alone. With no training
    documents, every byte costs eight bits. See :mod:`viewrank.llm` for other edge cases.

    :param training_filter: selects the training documents, all of which are counted. Null is treated as false.
    :param depth: the maximum context length in bytes.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be between 0 and {MAX_DEPTH}")
    docs = select_document_texts(
        docs, coalesce(training_filter, lit(False)).alias("training")
    )
    extract_ngrams = partial(byte_grams, depth)

    def compute_scores() -> DataFrame:
        ngram_scores = materialize(
            score_ngrams(materialize(count_keys(docs, extract_ngrams)), depth)
        )
        scored = sum_over_keys(
            docs, extract_ngrams, ngram_scores, ["score"]
        ).withColumnRenamed("n_keys", "n_bytes")
        return scored.withColumn(
            "bits_per_byte", -col("score") * math.log2(10) / col("n_bytes")
        )

    return materialize_result(docs.sparkSession, compute_scores)


def byte_grams(depth: int, texts: pa.Array) -> Ragged:
    """Pack each byte and end-of-text marker, with its ``depth`` preceding bytes, into a little-endian integer."""
    data = Ragged.from_bytes(pc.ascii_lower(texts))
    padded = np.insert(data.values, np.repeat(data.offsets, depth + 1), BOUNDARY_BYTE)
    ngrams = sliding_uint64(padded)[1 : len(padded) - depth] & LOW_BYTE_MASKS[depth + 1]
    padding_indices = np.cumsum(data.lengths() + depth + 1)[:, None] - np.arange(
        1, depth + 1
    )
    return Ragged.from_lengths(
        np.delete(ngrams, padding_indices.ravel()), data.lengths() + 1
    )


def score_ngrams(ngrams: DataFrame, depth: int) -> DataFrame:
    """Return each n-gram's ``key``, ``uses`` and ``score``: the log10 probability of its last byte given its context."""
    # A leading sentinel bit distinguishes prefixes of different lengths.
    byte_with_sentinel = shiftright("key", 8 * depth) + 256
    leading_bits = call_function("shiftright", byte_with_sentinel, col("bits_left"))
    decisions = ngrams.withColumn("bits_left", explode(lit(list(range(8))))).select(
        "key",
        "uses",
        "count",
        col("key").bitwiseAND((1 << 8 * depth) - 1).alias("context"),
        shiftright(leading_bits, 1).alias("prefix"),
        leading_bits.bitwiseAND(1).alias("bit"),
    )

    ones = col("count") * col("bit")
    bit_counts = decisions.withColumns(
        {"ones": ones, "zeros": col("count") - ones, "weighted": lit(None)}
    )
    levels = [_weigh(bit_counts)]
    for _ in range(depth):
        levels.append(_weigh(levels[-1].withColumn("context", _parent_context())))

    mixed = _mix_level_probabilities(
        levels.pop().withColumns(
            {"zero": lit(0.0), "one": lit(0.0), "left_over": lit(1.0)}
        )
    )
    while levels:
        # A node has at most 256 children, so this join has no hot keys.
        children = levels.pop().withColumn("parent", _parent_context())
        mixed = _mix_level_probabilities(
            children.join(
                mixed.withColumnRenamed("context", "parent"), ["parent", "prefix"]
            )
        )
    bit_prob = when(col("bit") == 1, col("one")).otherwise(col("zero"))
    return (
        decisions.join(mixed, NODE_KEY_COLUMNS)
        .groupBy("key", "uses")
        .agg(F.sum(log10(bit_prob)).alias("score"))
    )


def _parent_context() -> Column:
    return shiftright("context", 8)


def _weigh(children: DataFrame) -> DataFrame:
    """Build one tree level: each node's bit counts, ``weighted`` log probability and mixture weight ``own_share``."""
    nodes = children.groupBy(*NODE_KEY_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in ("zeros", "ones", "weighted"))
    )
    zeros, ones = col("zeros"), col("ones")
    kt_logp = (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1.0)
        - math.log(math.pi)
    )
    node_logp = col("own")
    child_logp = col("deeper")
    mixture_logp = (
        greatest(node_logp, child_logp)
        + log1p(exp(-F.abs(node_logp - child_logp)))
        - math.log(2)
    )
    # Leaf nodes have no children to mix with, so they use their own estimate.
    weighted = coalesce(mixture_logp, node_logp)
    node_weight = coalesce(1 / (1 + exp(child_logp - node_logp)), lit(1.0))
    estimated = nodes.withColumnRenamed("weighted", "deeper").withColumn("own", kt_logp)
    return materialize(
        estimated.select(
            *NODE_KEY_COLUMNS,
            zeros,
            ones,
            weighted.alias("weighted"),
            node_weight.alias("own_share"),
        )
    )


def _mix_level_probabilities(nodes: DataFrame) -> DataFrame:
    """Add a level's contribution to the ``zero`` and ``one`` probabilities, out of the remaining weight ``left_over``."""
    scale = col("left_over") * col("own_share") / (col("zeros") + col("ones") + 1)
    return nodes.select(
        *NODE_KEY_COLUMNS,
        (col("zero") + scale * (col("zeros") + 0.5)).alias("zero"),
        (col("one") + scale * (col("ones") + 0.5)).alias("one"),
        (col("left_over") * (1 - col("own_share"))).alias("left_over"),
    )


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma using Stirling's series at ``x + 8``, where it is accurate to about 11 digits."""
    z = x + 8
    series = (
        1 / 12 - (1 / 360 - (1 / 1260 - 1 / (1680 * z * z)) / (z * z)) / (z * z)
    ) / z
    rising_factorial = math.prod((x + i for i in range(1, 8)), start=x)
    return (
        (z - 0.5) * log(z)
        - z
        + math.log(2 * math.pi) / 2
        + series
        - log(rising_factorial)
    )
