"""Near-duplicate document detection using MinHash LSH, a sequential Bayesian test and exact verification.

Candidate pairs are never materialized as rows. They exist only inside a *tile*, two bounded blocks of documents that
one task compares (see :mod:`viewrank.llm.minhash`), and a tile emits no more edges than it has documents.

1. Documents with identical shingle sets are deduplicated, using the lowest id as their representative.
2. The members of each LSH bucket are compared with its *pivot*, the member with the most collisions across all bands.
   This takes linear time and connects most of a near-duplicate cluster regardless of its size.
3. If a bucket still spans multiple components, all cross-component pairs are compared so that no edge is missed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    signum,
    struct,
    substring,
    when,
    xxhash64,
)

from viewrank.llm.arrays import Ragged, iter_sorted_groups
from viewrank.llm.components import connected_components, local_connected_components
from viewrank.llm.documents import (
    select_document_texts,
    filter_by_ids,
    deduplicate_by_id,
)
from viewrank.llm.jobs import materialize_result
from viewrank.llm.minhash import (
    SIGNATURE_TYPE,
    MinHashConfig,
    CandidatePairFilters,
    compute_signatures,
)
from viewrank.llm.words import shingle_sets, slice_text_batches
from viewrank.operators.hot_keys import HotKeys
from viewrank.operators.lookup import lookup_join
from viewrank.storage import materialize

# Upper bounds on the average number of documents and shingles per block.
BLOCK_DOCUMENTS = 256
BLOCK_SHINGLES = 1 << 18


def near_duplicate_groups(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return each document's ``n_shingles``, ``component_id`` (the lowest id in its component) and ``kept`` flag.

    Text is split on ASCII whitespace, with only A to Z lowercased, and shingles are compared by their 64-bit
    hashes. A text shorter than the shingle size counts as one shingle. A text that is null or has no words matches
    nothing and is kept; see :mod:`viewrank.llm` for other edge cases.
    """
    return materialize_result(
        docs.sparkSession,
        lambda: _build_duplicate_groups(select_document_texts(docs), config),
    )


def remove_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group, preserving all columns."""
    return filter_by_ids(
        deduplicate_by_id(docs),
        near_duplicate_groups(docs, config).where(~col("kept")),
        "left_anti",
    )


def _build_duplicate_groups(docs: DataFrame, config: MinHashConfig) -> DataFrame:
    signatures = materialize(_compute_document_signatures(docs, config))
    non_empty_docs = signatures.where("n_shingles > 0")
    min_exprs = (
        F.min(name).alias(name) for name in ("doc_id", "n_shingles", "signature")
    )
    unique_docs = materialize(non_empty_docs.groupBy("digest").agg(*min_exprs))

    members = materialize(_bucket_members(unique_docs, config))
    candidate_ids = materialize(members.select("doc_id").distinct())
    finder = _DuplicatePairFinder(
        config,
        unique_docs,
        materialize(filter_by_ids(docs, candidate_ids, "left_semi")),
    )
    pivot_edges = finder.links(_pivot_groups(members))
    remaining_edges = finder.links(
        _multi_component_buckets(members, connected_components(pivot_edges))
    )

    components = _with_component(
        unique_docs, connected_components(pivot_edges.union(remaining_edges))
    )
    digest_lookup = materialize(components.select("digest", "component_id"))
    labeled_docs = lookup_join(non_empty_docs, digest_lookup, ["digest"]).select(
        "doc_id", "n_shingles", "component_id"
    )
    empty_docs = signatures.where("n_shingles = 0").select(
        "doc_id", "n_shingles", "doc_id"
    )
    return labeled_docs.union(empty_docs).withColumn(
        "kept", col("doc_id") == col("component_id")
    )


def _compute_document_signatures(docs: DataFrame, config: MinHashConfig) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            shingles = shingle_sets(batch["text"], config.shingle_words)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": shingles.lengths(),
                    "digest": [xxhash.xxh3_128_digest(row) for row in shingles.rows()],
                    "signature": [
                        row.tobytes()
                        for row in compute_signatures(shingles, config.hashes)
                    ],
                }
            )

    return docs.mapInArrow(
        hash_batches, "doc_id long, n_shingles long, digest binary, signature binary"
    )


def _bucket_members(signed: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return one row per document and non-singleton LSH ``bucket``, with the bucket's ``band`` and ``pivot``."""
    num_bands, band_width = config.banding()
    band_bytes = band_width * SIGNATURE_TYPE.itemsize
    bucket = xxhash64(
        "band", substring("signature", col("band") * band_bytes + 1, band_bytes)
    )
    banded = signed.withColumn("band", explode(lit(list(range(num_bands)))))
    entries = banded.select(bucket.alias("bucket"), "band", "doc_id", "n_shingles")
    # Hot buckets are never singletons, so their size can be estimated per salt. It only affects pivot selection.
    hot_keys = HotKeys(entries, ["bucket"])
    bucket_size = (
        count("*").over(Window.partitionBy("bucket", "_salt")) * hot_keys.piece_count()
    )
    colliding_entries = (
        hot_keys.spread(entries).withColumn("size", bucket_size).where("size > 1")
    )

    collision_count = F.sum("size").over(Window.partitionBy("doc_id"))
    members = materialize(
        colliding_entries.select(*entries.columns, collision_count.alias("mates"))
    )
    pivot = max_by("doc_id", struct("mates", bitwise_not("doc_id")))
    pivots = materialize(members.groupBy("bucket").agg(pivot.alias("pivot")))
    return lookup_join(members, pivots, ["bucket"]).drop("mates")


def _pivot_groups(members: DataFrame) -> DataFrame:
    """Build one comparison group per pivot, containing the members of all its buckets."""
    return members.select(
        col("pivot").alias("group"),
        lit(0).alias("band"),
        "doc_id",
        "n_shingles",
        col("doc_id").alias("component_id"),
        (col("doc_id") != col("pivot")).alias("passive"),
    ).distinct()


def _multi_component_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return buckets whose non-pivot members span multiple components, marking the largest component ``passive``."""
    non_pivots = materialize(
        _with_component(members.where("doc_id != pivot"), components)
    )
    sizes = non_pivots.groupBy("bucket", "component_id").count()
    largest_component = max_by("component_id", struct("count", "component_id"))
    bucket_stats = sizes.groupBy("bucket").agg(
        largest_component.alias("largest"), count("*").alias("components")
    )
    unresolved = lookup_join(
        non_pivots, materialize(bucket_stats.where("components > 1")), ["bucket"]
    )
    is_passive = (col("component_id") == col("largest")).alias("passive")
    return unresolved.select(
        col("bucket").alias("group"),
        "band",
        "doc_id",
        "n_shingles",
        "component_id",
        is_passive,
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "doc_id", "left").withColumn(
        "component_id", coalesce("component_id", "doc_id")
    )


def _assign_tiles(groups: DataFrame) -> DataFrame:
    """Split each group into blocks and replicate each member to every ``tile`` (block pair) that includes its block.

    Active blocks are numbered first, and passive blocks are only paired with active ones. A member's ``side`` is
    -1 or 1, or 0 when its block is paired with itself.
    """
    is_passive = col("passive")
    weight = least(
        greatest("n_shingles", lit(BLOCK_SHINGLES // BLOCK_DOCUMENTS)),
        lit(BLOCK_SHINGLES),
    )

    def count_blocks(condition: Column) -> Column:
        return ceil(F.sum(when(condition, weight).otherwise(0)) / BLOCK_SHINGLES)

    counts = groups.groupBy("group").agg(
        count_blocks(~is_passive).alias("actives"),
        count_blocks(is_passive).alias("passives"),
    )
    num_active = col("actives")
    num_passive = col("passives")
    doc_hash = xxhash64("doc_id")
    block = when(is_passive, num_active + pmod(doc_hash, num_passive)).otherwise(
        pmod(doc_hash, num_active)
    )
    paired_blocks = sequence(
        lit(0), when(is_passive, num_active).otherwise(num_active + num_passive) - 1
    )
    exploded = lookup_join(groups, materialize(counts), ["group"]).withColumns(
        {"own": block, "met": explode(paired_blocks)}
    )
    tile = xxhash64("group", least("own", "met"), greatest("own", "met")).alias("tile")
    side = signum(col("own") - col("met")).cast("byte").alias("side")
    return exploded.select(tile, side, "band", "doc_id", "component_id")


class _DuplicatePairFinder:
    """Finds near-duplicate edges within groups. Text is joined only for documents in a pair that passes filtering."""

    def __init__(
        self, config: MinHashConfig, signed: DataFrame, texts: DataFrame
    ) -> None:
        self._rule = config
        self._signatures = materialize(
            filter_by_ids(signed.select("doc_id", "signature"), texts, "left_semi")
        )
        self._texts = texts

    def links(self, groups: DataFrame) -> DataFrame:
        """Return materialized edges connecting similar group members, skipping passive-only and same-component pairs."""
        filters = CandidatePairFilters(self._rule)
        shingle_words = self._rule.shingle_words

        def prefilter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for tile, pairs in _filter_candidate_pairs(batches, filters):
                yield tile.take(np.flatnonzero(np.bincount(pairs.ravel())))

        def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for tile, pairs in _filter_candidate_pairs(batches, filters):
                verified_pairs = filters.verified(
                    shingle_sets(tile["text"], shingle_words), pairs
                )
                ids, root_ids = local_connected_components(
                    *tile["component_id"].to_numpy()[verified_pairs]
                )
                yield pa.record_batch(
                    {"left": root_ids[ids != root_ids], "right": ids[ids != root_ids]}
                )

        tiled_signatures = _assign_tiles(materialize(groups)).join(
            self._signatures, "doc_id"
        )
        candidates = materialize(
            _partition_by_tile(tiled_signatures).mapInArrow(
                prefilter, tiled_signatures.schema
            )
        )
        return materialize(
            _partition_by_tile(candidates.join(self._texts, "doc_id")).mapInArrow(
                verify, "left long, right long"
            )
        )


def _partition_by_tile(members: DataFrame) -> DataFrame:
    return members.repartition("tile").sortWithinPartitions("tile")


def _filter_candidate_pairs(
    batches: Iterator[pa.RecordBatch], filters: CandidatePairFilters
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each tile that has pairs passing the filters, along with those pairs as row indices."""
    for tile in iter_sorted_groups(batches, "tile"):
        side = tile["side"].to_numpy()
        component = tile["component_id"].to_numpy()
        pairs = np.stack(
            np.nonzero(
                np.triu((side[:, None] == -side) & (component[:, None] != component))
            )
        )
        if not pairs.size:
            continue
        signatures = (
            Ragged.from_bytes(tile["signature"])
            .values.view(SIGNATURE_TYPE)
            .reshape(len(tile), -1)
        )
        pairs = filters.survivors(
            signatures,
            filters.first_meeting_in(tile["band"][0].as_py(), signatures, pairs),
        )
        if pairs.size:
            yield tile, pairs
