"""Bottom-k fingerprints: the ``k`` smallest hashes of a text's word shingles.

A sketch is a uniform sample of shingles, drawn with the same hash function for every text. Merging sketches gives
the sketch of the union, and comparing two sketches estimates the overlap of their texts (Broder, "On the resemblance
and containment of documents", 1997). Estimates are exact for texts with fewer than ``k`` shingles; otherwise their
standard error is about ``1 / sqrt(k)`` or less.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    conv,
    explode_outer,
    get,
    least,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from viewrank.llm.arrays import Ragged, ragged_ranges
from viewrank.llm.documents import select_document_texts
from viewrank.llm.words import shingle_sets, slice_text_batches

# Hashes use 63 bits so that signed and unsigned sort orders match.
MAX_HASH = (1 << 63) - 1
HEX_DIGITS = 16


@dataclass(frozen=True)
class BottomK:
    """Column functions over sketches, which are ascending arrays of at most ``k`` hashes."""

    k: int = 128
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if self.k < 2 or self.shingle_words < 1:
            raise ValueError("k must be at least 2 and shingle_words positive")

    def sketch(self, text: Column | str) -> Column:
        """Compute the sketch of a text. The sketch is empty if the text is null or has no words.

        Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than a shingle counts as one shingle.
        """
        k, shingle_words = self.k, self.shingle_words

        @arrow_udf("array<long>")
        def bottom_k_hashes(texts: pa.Array) -> pa.Array:
            sketches = [pa.array([], pa.list_(pa.int64()))]
            for batch in slice_text_batches([pa.record_batch({"text": texts})]):
                shingles = shingle_sets(batch["text"], shingle_words)
                idx = ragged_ranges(
                    shingles.offsets[:-1], np.minimum(shingles.lengths(), k)
                )
                sketches.append(
                    Ragged(
                        (shingles.values[idx.values] >> 1).view(np.int64), idx.offsets
                    ).to_lists()
                )
            return pa.concat_arrays(sketches)

        return bottom_k_hashes(text)

    def merge(self, left: Column, right: Column) -> Column:
        """Merge two sketches into that of their union. Chunks of a text must overlap by ``shingle_words - 1`` words."""
        return F.slice(sort_array(array_union(left, right)), 1, self.k)

    def distinct_shingles(self, sketch: Column) -> Column:
        """Return an unbiased estimate of the number of distinct shingles."""
        estimate = (self.k - 1) * float(MAX_HASH) / self._complete_up_to(sketch)
        return when(size(sketch) < self.k, size(sketch).cast("double")).otherwise(
            estimate
        )

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity of two texts' shingle sets. Returns 1 if neither text has words."""
        return self._shared_among(
            array_union(left, right), left, right, if_none=lit(1.0)
        )

    def containment(self, part: Column, whole: Column) -> Column:
        """Estimate the fraction of ``part``'s shingles that also occur in ``whole``.

        Returns 1 if ``part`` has no words, and null if ``whole`` is so much larger that no estimate is possible.
        """
        return self._shared_among(part, part, whole, if_none=when(size(part) == 0, 1.0))

    def _complete_up_to(self, sketch: Column) -> Column:
        """Return the hash threshold up to which a sketch contains every shingle of its text."""
        return coalesce(get(sketch, self.k - 1), lit(MAX_HASH))

    def _shared_among(
        self, hashes: Column, left: Column, right: Column, if_none: Column
    ) -> Column:
        threshold = least(self._complete_up_to(left), self._complete_up_to(right))
        sample_size = size(F.filter(hashes, lambda value: value <= threshold))
        return coalesce(
            try_divide(size(array_intersect(left, right)), sample_size), if_none
        )


def fingerprint_documents(docs: DataFrame, sketcher: BottomK = BottomK()) -> DataFrame:
    """Compute each document's ``sketch`` and estimated ``distinct_shingles`` without shuffling its text.

    A null or empty text has an empty sketch; see :mod:`viewrank.llm` for other edge cases.
    """
    sketches = select_document_texts(docs).select(
        "doc_id", sketcher.sketch("text").alias("sketch")
    )
    return sketches.withColumn(
        "distinct_shingles", sketcher.distinct_shingles(col("sketch"))
    )


def merge_sketches(
    sketches: DataFrame, keys: Sequence[str], sketcher: BottomK = BottomK()
) -> DataFrame:
    """Merge sketches into one ``sketch`` per ``keys`` group, such as the pages of a book or the texts of a source.

    Each task emits at most ``k`` hashes per key, so groups can be arbitrarily large. Null keys form their own
    group, and null sketches are treated as empty.
    """
    hashes = sketches.select(
        struct(*keys).alias("key"), explode_outer("sketch").alias("hash")
    ).distinct()
    rank = row_number().over(Window.partitionBy("key").orderBy(asc_nulls_last("hash")))
    bottom_k = hashes.withColumn("place", rank).where(col("place") <= sketcher.k)
    return (
        bottom_k.groupBy("key")
        .agg(sort_array(collect_list("hash")).alias("sketch"))
        .select("key.*", "sketch")
    )


def sketch_to_hex(sketch: Column) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return lower(
        array_join(
            transform(sketch, lambda value: lpad(F.hex(value), HEX_DIGITS, "0")), ""
        )
    )


def sketch_from_hex(hex_string: Column) -> Column:
    """Decode a sketch encoded by :func:`sketch_to_hex`."""
    hashes = regexp_extract_all(hex_string, lit(f".{{{HEX_DIGITS}}}"), 0)
    return transform(hashes, lambda digits: conv(digits, 16, 10).cast("long"))
