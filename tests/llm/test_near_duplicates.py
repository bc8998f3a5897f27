"""Test near-duplicate groups against an all-pairs comparison, and the pair filters' probabilistic guarantees."""

import random

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    replace_random_words,
    generate_text,
    create_dirty_documents_df,
)
from tests.support import collect_sorted_rows
from viewrank.llm import components, near_duplicates
from viewrank.llm.arrays import Ragged
from viewrank.llm.minhash import MinHashConfig, CandidatePairFilters, compute_signatures
from viewrank.llm.near_duplicates import near_duplicate_groups
from viewrank.storage import materialize


def make_numbered_words(start, end):
    return " ".join(f"w{number}" for number in range(start, end))


def generate_signature_pairs(shared, own, num_pairs=2_000):
    """Generate MinHash signatures for random set pairs with ``shared`` common values and ``own`` unique values per set."""
    values = np.random.default_rng(1).integers(
        0, 2**64, (num_pairs, shared + 2 * own), np.uint64
    )
    sets = np.stack([values[:, : shared + own], values[:, own:]], axis=1)
    lengths = np.full(2 * num_pairs, shared + own)
    return (
        compute_signatures(Ragged.from_lengths(sets.ravel(), lengths), 256),
        np.arange(2 * num_pairs).reshape(-1, 2).T,
    )


def test_groups_match_brute_force_when_buckets_are_split_into_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 8)
    # Variant similarities are close to the threshold, so many edges involve neither a pivot nor a base text.
    variants = [
        replace_random_words(generate_text(base_seed, 100), seed, 1 + seed % 5)
        for base_seed in range(3)
        for seed in range(40)
    ]
    chain = [
        make_numbered_words(start, start + 100) for start in range(1_000, 1_100, 10)
    ]
    boundary_cases = [
        make_numbered_words(0, 81),
        make_numbered_words(0, 101),
        make_numbered_words(500, 580),
        make_numbered_words(500, 601),
    ]
    duplicates = [
        generate_text(7, 30),
        generate_text(7, 30),
        generate_text(7, 30).replace("ka", "KA").replace(" ", "\t\n"),
    ]
    texts = [*variants, *chain, *boundary_cases, *duplicates]
    random.Random(1).shuffle(texts)
    texts = dict(enumerate(texts)) | EDGE_CASE_TEXTS

    actual = collect_by_doc_id(
        near_duplicate_groups(
            create_dirty_documents_df(spark, texts), MinHashConfig(shingle_words=2)
        )
    )
    expected = brute_force.near_duplicate_groups(texts, 2)
    assert {
        doc_id: (row["n_shingles"], row["component_id"], row["kept"])
        for doc_id, row in actual.items()
    } == expected


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(create_documents_df(spark, {})).isEmpty()


def test_finds_chain_and_star_components_spanning_multiple_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 400)
    ids = random.Random(1).sample(range(-500, 500), 700)
    edges = [
        *zip(ids[:300], ids[1:301]),
        *((ids[301], leaf) for leaf in ids[302:]),
        (ids[5], ids[200]),
    ]
    components_df = components.connected_components(
        materialize(spark.createDataFrame(edges, "left long, right long"))
    )
    assert dict(
        collect_sorted_rows(components_df)
    ) == brute_force.find_connected_components(ids, edges)


def test_signature_matches_have_binomial_mean_and_variance():
    signatures, pairs = generate_signature_pairs(shared=80, own=10)
    matches = (signatures[pairs[0]] == signatures[pairs[1]]).sum(axis=1)
    assert matches.mean() == pytest.approx(0.8 * 256, abs=0.5)
    assert matches.var() == pytest.approx(0.8 * 0.2 * 256, rel=0.1)


@pytest.mark.parametrize("shared, own, survivors", [(80, 10, 2_000), (50, 25, 0)])
def test_sequential_filter_keeps_pairs_at_threshold_and_prunes_dissimilar_pairs(
    shared, own, survivors
):
    assert (
        CandidatePairFilters(MinHashConfig())
        .survivors(*generate_signature_pairs(shared, own))
        .shape[1]
        == survivors
    )


def test_pruning_cutoffs_match_numerically_integrated_posterior():
    config = MinHashConfig()
    similarity = np.linspace(0, 1, 200_001)

    def compute_posterior(matches, num_hashes):
        density = similarity**matches * (1 - similarity) ** (num_hashes - matches)
        return density[similarity >= config.threshold].sum() / density.sum()

    for num_batches, min_matches in enumerate(config.least_matches(), 1):
        assert (
            compute_posterior(min_matches - 1, 32 * num_batches)
            < config.miss_probability / 8
            <= compute_posterior(min_matches, 32 * num_batches)
        )


def test_rejects_config_with_too_few_hashes_for_threshold():
    with pytest.raises(ValueError, match="too few hashes"):
        MinHashConfig(threshold=0.01)
