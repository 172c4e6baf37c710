import random

import numpy as np
import pytest

from morrow.llm import near_dedup, queries
from morrow.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, mix64
from morrow.llm.components import EDGE_SCHEMA, connected_components
from morrow.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from morrow.llm.superminhash import EMPTY_SLOT, compute_signatures
from morrow.sources.small import from_records
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_documents_retained,
    documents,
    replace_random_words,
    sort_rows,
    assign_doc_ids,
    odd_rows,
    generate_text,
    collect_sorted_tuples,
)


def test_sample_corpus_matches_brute_force(spark, study_dir, sample_rows):
    assert collect_sorted_tuples(
        queries.near_duplicates(spark, study_dir)
    ) == brute_force.near_copies(sample_rows)


def test_handles_edge_cases_threshold_boundary_and_transitive_matches(spark):
    words = [f"w{n}" for n in range(400)]
    at_threshold = [" ".join(words[:34]), " ".join(words[:44])]
    below_threshold = [" ".join(words[50:83]), " ".join(words[50:93])]
    transitive_chain = [
        " ".join(words[100 + 10 * n : 200 + 10 * n]) for n in (3, 0, 5, 1, 4, 2, 7, 6)
    ]
    rows = [
        *odd_rows(),
        *enumerate([*at_threshold, *below_threshold, *transitive_chain], 100),
    ]
    actual = collect_sorted_tuples(find_near_duplicates(documents(spark, rows)))
    assert actual == brute_force.near_copies(rows)
    assert {(101, 40, 100, False), (103, 39, 103, True), (110, 96, 104, False)} <= set(
        actual
    )


def test_oversized_groups_are_split_without_losing_matches(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_WEIGHT", 4000)
    base = generate_text("base", 150)
    boilerplate = generate_text("boilerplate", 100)
    borderline_texts = [replace_random_words(base, n, 1 + n % 4) for n in range(80)]
    derived_texts = [
        replace_random_words(text, f"again {n}", 2)
        for n, text in enumerate(borderline_texts[::3])
    ]
    boilerplate_texts = [
        f"{boilerplate} {generate_text(n % 50, 10 + n % 50 + n // 50)}"
        for n in range(70)
    ]
    texts = [*borderline_texts, *derived_texts, *boilerplate_texts]
    random.Random(0).shuffle(texts)
    rows = assign_doc_ids(texts)
    assert collect_sorted_tuples(
        find_near_duplicates(documents(spark, rows))
    ) == brute_force.near_copies(rows)


@pytest.fixture
def reopened(monkeypatch) -> dict[int, int]:
    """Record the number of shingles listed for each document that reaches the prefix filter."""
    shingle_counts = {}
    original_prefix_groups = near_dedup._prefix_groups

    def spy_prefix_groups(members_df, similarity):
        shingle_counts.update(
            (row_id, len(shingles))
            for row_id, shingles in collect_sorted_tuples(members_df, "row", "rest")
        )
        return original_prefix_groups(members_df, similarity)

    monkeypatch.setattr(near_dedup, "_prefix_groups", spy_prefix_groups)
    monkeypatch.setattr(near_dedup, "BLOCK_WEIGHT", 30_000)
    return shingle_counts


def test_single_outlier_does_not_send_resolved_cluster_to_prefix_filter(
    spark, reopened
):
    base = generate_text("base", 200)
    rows = assign_doc_ids(
        [
            base,
            *(replace_random_words(base, n, 1) for n in range(300)),
            f"{base} {generate_text(0, 150)}",
        ]
    )
    assert collect_sorted_tuples(
        find_near_duplicates(documents(spark, rows))
    ) == brute_force.near_copies(rows)
    assert list(reopened) == [301]


def test_cluster_with_many_near_misses_sends_only_edited_shingles_to_prefix_filter(
    spark, reopened
):
    base = generate_text("base", 200)
    rows = assign_doc_ids(
        [replace_random_words(base, n, 1 + (n + 3) % 8) for n in range(400)]
    )
    assert collect_sorted_tuples(
        find_near_duplicates(documents(spark, rows))
    ) == brute_force.near_copies(rows)
    assert len(reopened) > 100
    assert all(
        num_shingles <= 5 * (1 + (n + 3) % 8) for n, num_shingles in reopened.items()
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text("text", 200)
    retained_rows = [(1, text), (3, ""), (4, None), (None, "alone")]
    duplicate_rows = [(1, text), (2, replace_random_words(text, 0, 1)), (None, text)]
    assert_documents_retained(
        drop_near_duplicates(documents(spark, retained_rows + duplicate_rows)),
        retained_rows,
    )


def test_empty_table(spark):
    assert collect_sorted_tuples(find_near_duplicates(documents(spark, []))) == []


def test_rejects_invalid_similarity_threshold():
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=0)


def test_connected_components_of_path_and_star_graphs_across_partitions(
    spark, many_partitions
):
    path = random.Random(0).sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((500, leaf) for leaf in range(100, 140))]
    edges_df = from_records(
        spark, [{"node": max(e), "root": min(e)} for e in edges], EDGE_SCHEMA
    )
    expected = [
        *((n, 0) for n in range(1, 60)),
        *((n, 100) for n in [*range(101, 140), 500]),
    ]
    assert collect_sorted_tuples(connected_components(edges_df)) == sort_rows(expected)


def _compute_reference_signature(elements: np.ndarray, size: int) -> list[int]:
    signature = [EMPTY_SLOT] * size
    for element in elements:
        hashes = mix64(
            element + GOLDEN_GAMMA * np.arange(1, size + 1, dtype=np.uint64)
        ).tolist()
        permutation = list(range(size))
        for rank, hash_value in enumerate(hashes):
            swap_index = rank + ((hash_value % 2**32) * (size - rank) >> 32)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            signature[permutation[rank]] = min(
                signature[permutation[rank]], rank << 48 | hash_value >> 16
            )
    return signature


def test_early_stopping_does_not_change_signatures():
    random_bits = np.random.default_rng(0).bit_generator.random_raw
    sets = [random_bits(size) for size in (0, 1, 5, 40, 300)]
    actual = compute_signatures(
        np.concatenate(sets), lengths_to_offsets([len(s) for s in sets]), 32
    )
    assert actual.tolist() == [
        _compute_reference_signature(elements, 32) for elements in sets
    ]


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(1).bit_generator.random_raw((2000, 60))
    offsets = np.arange(2001) * 45
    left, right = (
        compute_signatures(s.ravel(), offsets, 128)
        for s in (unions[:, :45], unions[:, 15:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.6 * 0.25 / 128
