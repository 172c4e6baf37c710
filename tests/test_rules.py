"""Test exact-split decision trees against a reference that sorts each node by every feature."""

import numpy as np
import pyarrow as pa
import pytest

from morrow.models.forest.rules import fit_tree_rules
from morrow.queries.preparation_sql import PREPARE_TABULAR_CLASSES
from morrow.sources.workspace import checkpoint
from tests.compare import assert_same_rows
from tests.frames import create_df, collect_sorted_tuples


def compute_expected_rules(
    x: np.ndarray, y: np.ndarray, max_depth: int, feature_names: list
) -> list[tuple]:
    classes, class_counts = np.unique(y, return_counts=True)
    weights = (y[:, None] == classes) / class_counts
    rules = []
    node_queue = [(1, np.arange(len(y)))]
    for node, row_indices in node_queue if len(y) else []:
        class_totals, splits = weights[row_indices].sum(axis=0), []
        class_probs = class_totals / class_totals.sum()
        can_split = node < 2 ** max_depth and np.count_nonzero(class_totals) > 1
        for feature, column in enumerate(x[row_indices].T if can_split else []):
            values, sorted_weights = (
                np.sort(column),
                weights[row_indices[column.argsort()]],
            )
            child_weights = (
                sorted_weights.cumsum(axis=0)[:-1],
                sorted_weights[::-1].cumsum(axis=0)[-2::-1],
            )
            purity = (
                sum((w**2).sum(axis=1) / w.sum(axis=1) for w in child_weights)
                / class_totals.sum()
            )
            split_indices = np.flatnonzero(np.diff(values) > 1e-7)
            splits += [
                (feature, (values[i] + values[i + 1]) / 2, purity[i])
                for i in split_indices
            ]
        feature_name = threshold = None
        if splits:
            best_purity = max(purity for *_, purity in splits)
            feature, threshold, _ = min(
                split for split in splits if split[2] >= best_purity - 1e-9
            )
            feature_name = feature_names[feature]
            right_mask = x[row_indices, feature] > threshold
            node_queue += [
                (2 * node, row_indices[~right_mask]),
                (2 * node + 1, row_indices[right_mask]),
            ]
        predicted = classes[class_probs >= class_probs.max() - 1e-9].min()
        rules.append(
            (
                node,
                feature_name,
                threshold,
                len(row_indices),
                1 - class_probs @ class_probs,
                predicted,
            )
        )
    return rules


def assert_rules(actual, expected: list[tuple]) -> None:
    actual = actual.toArrow()
    records = [dict(zip(actual.column_names, rule, strict=True)) for rule in expected]
    assert_same_rows(actual, pa.Table.from_pylist(records, actual.schema))


def test_matches_reference_on_clustered_near_equal_tied_and_large_values(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr("morrow.models.forest.rules._PART_ROWS", 50)
    rng = np.random.default_rng(0)
    clustered = 4.95 + rng.normal(0, 1e-4, 300)
    large = rng.normal(0, 1e20, 300)
    y = np.where(rng.random(300) < 0.02, 9, (clustered > 4.95) + 2 * (large > 1e20))
    x = np.column_stack(
        [y * 1e-8, clustered, -clustered, large, rng.integers(3, size=300)]
    )
    rows = [(label, *row) for label, row in zip(y, x, strict=True)]
    train_df = create_df(
        spark, "label int, a double, b double, c double, d double, e double", rows
    )
    assert_rules(
        fit_tree_rules(train_df.repartition(3), 3),
        compute_expected_rules(x, y, 3, list(range(5))),
    )


def test_splits_with_zero_gain_but_not_on_constant_features(spark):
    rows = [(0, 0, 0), (1, 0, 1), (1, 1, None), (0, 1, 1), (0, 1, 1), (1, 1, 1)]
    xor_df = create_df(spark, "label int, a double, b double", rows[:4])
    assert collect_sorted_tuples(
        fit_tree_rules(xor_df, 1), "node", "position", "threshold", "impurity"
    ) == [
        (1, 0, 0.5, 0.5),
        (2, None, None, 0.5),
        (3, None, None, 0.5),
    ]
    constant_df = create_df(spark, "label int, a double, b double", rows[3:])
    assert collect_sorted_tuples(fit_tree_rules(constant_df)) == [
        (1, None, None, 3, 0.5, 0)
    ]
    with pytest.raises(ValueError):
        fit_tree_rules(constant_df, max_depth=40)


def test_checkpoints_blocks_once_and_aggregates_counts_across_blocks(
    spark, monkeypatch
):
    checkpointed_dfs = []
    rules_module = "morrow.models.forest.rules"
    # The block size constant is now named _BLOCK_VALUES; this patch target must match it.
    monkeypatch.setattr(f"{rules_module}._BLOCK_VALUES", 100)
    monkeypatch.setattr(
        f"{rules_module}.checkpoint",
        lambda df: checkpointed_dfs.append(df) or checkpoint(df),
    )
    rng = np.random.default_rng(0)
    x = rng.normal(size=(500, 2)).round(1)
    y = np.where(x[:, 0] > 1, 3, rng.integers(2, size=500) + (x[:, 1] > 0))
    train_df = create_df(
        spark, "label int, a double, b double", list(zip(y, *x.T, strict=True))
    )
    assert_rules(
        fit_tree_rules(train_df.coalesce(1), 3), compute_expected_rules(x, y, 3, [0, 1])
    )
    assert [df.count() for df in checkpointed_dfs if "block" in df.columns] == [10]
