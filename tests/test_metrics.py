import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from morrow.functions.ordinal import soft_label, argmax_class
from morrow.operators import classes, metrics
from tests.frames import create_df, collect_sorted_tuples
from tests.studies import make_date


@pytest.fixture
def scored(spark):
    rows = [
        (make_date(0), 6, 6),
        (make_date(0), 7, 8),
        (make_date(1), 8, 6),
        (make_date(1), 7, 7),
        (make_date(2), None, 7),
    ]
    return create_df(spark, "date date, actual int, predicted int", rows)


def test_error_metrics(scored):
    assert metrics.error_metrics(scored).first().asDict() == pytest.approx(
        {
            "row_count": 4,
            "zero_actuals": 0,
            "actual_variance": 0.5,
            "accuracy": 0.5,
            "mae": 0.75,
            "mse": 1.25,
            "mape": 9.821429,
            "mspe": 16.071429,
            "r2": -1.5,
        }
    )


def test_daily_average_error(scored):
    assert tuple(metrics.daily_average_error(scored).first()) == pytest.approx(
        (2, 0.790569, 0.25)
    )


def test_classification_report(scored):
    expected = [
        ("class", 6, 0.5, 1, 2 / 3, 1),
        ("class", 7, 1, 0.5, 2 / 3, 2),
        ("class", 8, 0, 0, 0, 1),
        ("macro", None, 0.5, 0.5, 4 / 9, 4),
        ("weighted", None, 0.625, 0.5, 0.5, 4),
    ]
    assert collect_sorted_tuples(metrics.classification_report(scored)) == [
        pytest.approx(row) for row in expected
    ]


def test_balanced_weights_give_each_class_the_same_total(scored):
    weight = classes.balanced_weight("actual", classes.count_classes(scored, "actual"))
    totals = dict(scored.groupBy("actual").agg(F.sum(weight)).collect())
    assert totals == pytest.approx({6: 4 / 3, 7: 4 / 3, 8: 4 / 3, None: None})


def test_count_classes_raises_above_max_classes(spark):
    with pytest.raises(ValueError, match="at most"):
        classes.count_classes(spark.range(classes.MAX_CLASSES + 1), "id")


@pytest.mark.parametrize("logit", [0, 900, 1e38])
def test_ordinal_loss_is_numerically_stable_for_uniform_logits(spark, logit):
    logits_df = create_df(
        spark, "label int, logits array<float>", [(0, [logit] * 3), (1, [logit] * 3)]
    )
    losses = dict(
        collect_sorted_tuples(
            metrics.mean_ordinal_loss(logits_df, ["label"]), "label", "loss"
        )
    )
    assert losses == pytest.approx({0: 0.013443, 1: 0.001135}, abs=1e-6)
    assert logits_df.select(argmax_class(col("logits"))).first()[0] == 0


def test_soft_label_decays_with_class_distance(spark):
    [probabilities] = spark.range(1).select(soft_label(lit(0), lit(3))).first()
    assert probabilities == pytest.approx([0.388326, 0.351372, 0.260303], abs=1e-6)
