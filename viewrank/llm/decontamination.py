"""Detect benchmark contamination in documents using only DataFrame functions.

Any near-duplicate that meets the similarity threshold must contain an exact run of the item's words. The minimum
length of that run is computed per item, and the window size is chosen so that one and a half windows fit in it.
Documents are windowed with a stride of half the window size and items with a stride of one word, so every match
shares an identical window with the item. Windows are candidates if their SimHash fingerprints are within a Hamming
radius; the block index has no false negatives. Every item-length span around a candidate is then verified using
weighted word shingles. The result is equivalent to a brute-force check of every span in every document.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    bit_count,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    floor,
    get,
    greatest,
    inline,
    lag,
    lit,
    lower,
    max_by,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftright,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from viewrank.llm.documents import (
    select_document_texts,
    filter_by_ids,
    deduplicate_by_id,
)
from viewrank.llm.jobs import materialize_result
from viewrank.llm.simhash import block_key, explode_probe_keys, with_fingerprint
from viewrank.operators.lookup import lookup_join
from viewrank.storage import materialize

# Window sizes are in word bigrams. With unigrams, the most frequent words would dominate every fingerprint.
WINDOW_SIZES = [1, 3, 5, 7, 11, 15, 23, 31]
# Maximum number of index rows per broadcast. Larger benchmarks take multiple passes over the documents.
MAX_INDEX_ROWS = 2_000_000


@dataclass(frozen=True)
class ContaminationConfig:
    """Settings for matching a document span to a benchmark item.

    :param threshold: the minimum similarity, defined as the fraction of the item's shingle weight found in the span.
        Shingles are weighted by inverse item frequency, so boilerplate instructions contribute little.
    :param radius: the maximum Hamming distance between the fingerprints of matching windows.
    :param blocks: the number of blocks per fingerprint. Fewer blocks give a larger index with fewer false positives.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 7
    blocks: int = 4

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 2
            or self.radius < 0
            or not 0 < self.threshold <= 1
            or not 2 <= self.blocks <= 8
        ):
            raise ValueError(
                "need shingle_words >= 2, radius >= 0, a threshold in (0, 1] and 2 to 8 blocks"
            )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Find the best match for each ``benchmark`` item (``item_id``, ``text``) in each document that contains it.

    Returns ``doc_id``, ``item_id``, ``first_word`` (zero-based), ``item_words`` and ``similarity``. Text is tokenized
    into lowercase alphanumeric words. An item shorter than a shingle is treated as a single shingle and must match
    exactly. Items with null text or no words never match, nor do null or empty documents. Duplicate items count
    once, and ``item_id`` may be null. See :mod:`viewrank.llm` for other edge cases.
    """

    def find_matches() -> DataFrame:
        tokenized = benchmark.select("item_id", _words().alias("words")).where(
            F.size("words") > 0
        )
        tokenized = materialize(
            tokenized.withColumn("item", xxhash64("words")).distinct()
        )
        items = tokenized.select("item", "words").distinct()
        is_short = F.size("words") < config.shingle_words
        texts = select_document_texts(docs)
        short_items = items.where(is_short)
        long_items = items.where(~is_short)
        shingles = _weighted_shingles(long_items, config)
        matches = _verify_candidates(
            _find_candidates(
                texts,
                _with_min_exact_match_length(long_items, shingles, config),
                config,
            ),
            shingles,
            config,
        )
        if not short_items.isEmpty():
            matches = matches.unionByName(_find_exact_matches(texts, short_items))
        with_item_ids = lookup_join(
            materialize(matches), tokenized.select("item", "item_id"), ["item"]
        )
        return with_item_ids.select(
            "doc_id", "item_id", "first_word", "item_words", "similarity"
        )

    return materialize_result(docs.sparkSession, find_matches)


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return each document's ``contaminated`` flag, number of matched ``items`` and maximum ``similarity``."""
    matches_by_doc = find_contamination(docs, benchmark, config).groupBy("doc_id")
    match_stats = matches_by_doc.agg(
        count("*").alias("items"), F.max("similarity").alias("similarity")
    )
    flagged = (
        select_document_texts(docs)
        .select("doc_id")
        .join(match_stats, "doc_id", "left")
        .fillna(0)
    )
    return flagged.select(
        "doc_id", (col("items") > 0).alias("contaminated"), "items", "similarity"
    )


def remove_contaminated_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return the documents that match no benchmark item, preserving all columns."""
    return filter_by_ids(
        deduplicate_by_id(docs),
        find_contamination(docs, benchmark, config),
        "left_anti",
    )


def _words() -> Column:
    return regexp_extract_all(lower("text"), lit(r"[\p{L}\p{N}\p{M}]+"), 0)


def _ngrams(words: str, size: Column | int) -> Column:
    """Return all word n-grams of length ``size``, in order."""
    ngrams = transform(words, lambda _, i: array_join(F.slice(words, i + 1, size), " "))
    return F.slice(ngrams, 1, greatest(F.size(words) - size + 1, lit(0)))


def _find_exact_matches(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Find the first exact occurrence of each item's word sequence in each document."""
    item_shingle = array_join("words", " ").alias("shingle")
    item_lookup = materialize(
        items.select("item", F.size("words").alias("item_words"), item_shingle)
    )
    sizes = sorted(item_lookup.agg(collect_set("item_words")).first()[0])
    docs_by_size = docs.select("doc_id", _words().alias("words")).withColumn(
        "size", explode(lit(sizes))
    )
    ngrams = docs_by_size.select(
        "doc_id", posexplode(_ngrams("words", col("size"))).alias("place", "shingle")
    )
    matches = lookup_join(ngrams, item_lookup, ["shingle"]).groupBy(
        "doc_id", "item", "item_words"
    )
    return matches.agg(F.min("place").alias("first_word")).withColumn(
        "similarity", lit(1.0)
    )


def _share(weight: Column) -> Column:
    return (weight / col("total")).cast("double")


def _weighted_shingles(items: DataFrame, config: ContaminationConfig) -> DataFrame:
    """Return each distinct ``shingle`` per item, with its first ``offset``, ``weight`` and the item's ``total`` weight."""
    exploded = items.select(
        "item",
        posexplode(_ngrams("words", config.shingle_words)).alias("offset", "shingle"),
    )
    shingles = materialize(
        exploded.groupBy("item", "shingle").agg(F.min("offset").alias("offset"))
    )
    # Use decimal weights so sums are exact and independent of order.
    weights = shingles.groupBy("shingle").agg(
        (1 / count("*")).cast("decimal(13, 12)").alias("weight")
    )
    weighted = lookup_join(shingles, weights, ["shingle"])
    return materialize(
        weighted.withColumn("total", F.sum("weight").over(Window.partitionBy("item")))
    )


def _with_min_exact_match_length(
    items: DataFrame, shingles: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Add ``intact_words``, the number of consecutive item words guaranteed in any span that meets the threshold.

    Taking the highest-weight shingles first gives the minimum number such a span must contain. Only its remaining
    positions can split them into segments. Two segments can overlap only on words repeated within the item, which
    sets the minimum gap between them. The longest segment has at least the average number of shingles per segment.
    """
    by_weight_desc = Window.partitionBy("item").orderBy(desc("weight"), "offset")
    cumulative = shingles.withColumn(
        "share", _share(F.sum("weight").over(by_weight_desc))
    )
    min_shingles = cumulative.groupBy("item").agg(
        (count_if(col("share") < config.threshold) + 1).alias("needed")
    )

    overlaps = (_ngrams("words", size) for size in range(1, config.shingle_words))
    min_gap = sum(
        (F.size(array_distinct(ngrams)) == F.size(ngrams)).cast("int")
        for ngrams in overlaps
    )
    max_unmatched = F.size("words") - config.shingle_words + 1 - col("needed")
    max_segments = coalesce(
        floor(try_divide(max_unmatched, min_gap)) + 1, col("needed")
    )
    min_match_length = ceil(col("needed") / max_segments) + config.shingle_words - 1
    return materialize(
        items.join(min_shingles, "item").select(
            "item", "words", min_match_length.alias("intact_words")
        )
    )


def _stride(size: Column) -> Column:
    return shiftright(size + 1, 1)


def _windows(texts: DataFrame, size: Column, stride: Column) -> DataFrame:
    """Explode ``words`` into one row per sliding window, with its ``size``, ``start`` and ``fingerprint``."""
    next_words = F.slice("words", 2, F.size("words"))
    hashed = texts.withColumn(
        "hashes", transform(next_words, lambda word, i: xxhash64(get("words", i), word))
    )
    eligible = hashed.withColumn("size", size).where(F.size("hashes") >= col("size"))
    windows = eligible.withColumn(
        "start", explode(sequence(lit(0), F.size("hashes") - col("size"), stride))
    )
    return with_fingerprint(
        windows.withColumn("hashes", F.slice("hashes", col("start") + 1, col("size"))),
        "hashes",
    )


def _find_candidates(
    docs: DataFrame, items: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Return the ``region`` of words, starting at ``origin``, around each window that matches an ``item`` window."""
    valid_sizes = F.filter(
        lit(WINDOW_SIZES), lambda size: size + _stride(size) <= col("intact_words")
    )
    item_fingerprints = materialize(
        _windows(items, array_max(valid_sizes), lit(1))
        .select(
            "item",
            F.size("words").alias("item_words"),
            "size",
            col("fingerprint").alias("wanted"),
        )
        .distinct()
    )
    join_key = col("key") * (WINDOW_SIZES[-1] + 1) + col("size")
    index = explode_probe_keys(
        item_fingerprints, "wanted", config.radius, config.blocks
    ).withColumn("key", join_key)
    num_index_rows, sizes = index.agg(count("*"), collect_set("size")).first()

    tokenized = docs.select("doc_id", _words().alias("words"))
    probes = (
        _windows(
            tokenized,
            explode(lit(sorted(sizes)).cast("array<int>")),
            _stride(col("size")),
        )
        .withColumn("block", explode(lit(list(range(config.blocks)))))
        .withColumn("key", block_key(col("fingerprint"), col("block"), config.blocks))
        .withColumn("key", join_key)
    )
    hamming_distance = bit_count(col("fingerprint").bitwiseXOR(col("wanted")))
    # Nearby matches share a region, which covers every item-length span that contains one of them.
    region_start = greatest(
        col("start") - col("start") % col("item_words") - col("item_words"), lit(0)
    )
    region = F.slice("words", region_start + 1, 3 * col("item_words"))

    def probe_index(shard: DataFrame) -> DataFrame:
        matches = probes.join(broadcast(shard.drop("size")), "key").where(
            hamming_distance <= config.radius
        )
        return matches.select(
            "doc_id",
            "item",
            "item_words",
            region_start.alias("origin"),
            region.alias("region"),
        )

    num_shards = max(1, math.ceil(num_index_rows / MAX_INDEX_ROWS))
    shards = (
        index.where(pmod(xxhash64("item", "wanted"), lit(num_shards)) == i)
        for i in range(num_shards)
    )
    return reduce(
        DataFrame.union,
        (materialize(probe_index(shard).distinct()) for shard in shards),
    )


def _verify_candidates(
    candidates: DataFrame, shingles: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Return the most similar span for each document and item, if it meets the threshold.

    Similarity is a running sum: a shingle's weight is added when it enters the sliding span and subtracted when it
    leaves. Ties are broken by the most shingles aligned with their offsets in the item, then by the earliest span.
    """
    pair_cols = ["doc_id", "item", "item_words"]
    ngrams = posexplode(_ngrams("region", config.shingle_words)).alias(
        "place", "shingle"
    )
    exploded = (
        candidates.distinct()
        .select(*pair_cols, "origin", ngrams)
        .withColumn("place", col("origin") + col("place"))
    )
    matched_shingles = (
        lookup_join(exploded, shingles, ["item", "shingle"]).drop("origin").distinct()
    )

    def make_event(first_word: Column, delta: Column, aligned: bool) -> Column:
        first_word = greatest(first_word, lit(0)).alias("first_word")
        return struct(first_word, delta.alias("gain"), lit(aligned).alias("aligned"))

    position, weight = col("place"), col("weight")
    # To avoid double counting, a shingle enters the span only after its previous occurrence has left.
    prev_position = lag("place").over(
        Window.partitionBy(*pair_cols, "shingle").orderBy("place")
    )
    entry_position = greatest(
        position + config.shingle_words - col("item_words"), col("previous") + 1
    )
    weight_events = [
        make_event(entry_position, weight, False),
        make_event(position + 1, -weight, False),
    ]
    events = inline(
        array(*weight_events, make_event(position - col("offset"), lit(None), True))
    )
    window_spec = Window.partitionBy(*pair_cols).orderBy("first_word")
    scores = {
        "similarity": _share(F.sum("gain").over(window_spec)),
        "in_place": count_if("aligned").over(
            window_spec.rangeBetween(Window.currentRow, Window.currentRow)
        ),
    }
    scored = (
        matched_shingles.withColumn("previous", prev_position)
        .select(*pair_cols, "total", events)
        .withColumns(scores)
    )
    best_start = max_by(
        "first_word", struct("similarity", "in_place", -col("first_word"))
    )
    matches = scored.where(col("similarity") >= config.threshold).groupBy(*pair_cols)
    return matches.agg(
        best_start.alias("first_word"), F.max("similarity").alias("similarity")
    )
