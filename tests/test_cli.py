"""End-to-end CLI tests, from synthetic CSV exports to forecasts."""

import json
import random
import shlex

import pytest

from morrow.cli import main
from tests.studies import make_timestamp, format_export_line

SPEC = {
    "target": "sleep",
    "totals": ["coffee"],
    "trailing": [{"name": "cups", "variables": ["coffee"], "how": "sum"}],
}


@pytest.fixture
def morrow(spark, tmp_path):
    """Return a CLI runner that expands ``~`` to a directory with ``exports`` and ``spec.json``."""
    rng, lines = random.Random(0), []
    for person, day in ((person, day) for person in "abc" for day in range(30)):
        lines.append(
            format_export_line(
                (person, make_timestamp(day), "sleep", rng.randint(5, 9))
            )
        )
        lines.append(
            format_export_line(
                (person, make_timestamp(day), "coffee", rng.randint(0, 4))
            )
        )
    (tmp_path / "exports").mkdir()
    (tmp_path / "exports" / "diary.csv").write_text("\n".join(lines))
    (tmp_path / "spec.json").write_text(json.dumps(SPEC))
    return lambda command: main(
        [arg.replace("~", str(tmp_path)) for arg in shlex.split(command)]
    )


def test_explore(morrow, capsys):
    morrow("explore ~/exports ~/out --spec ~/spec.json")
    assert "measure" in capsys.readouterr().out


def test_prepare_accepts_mode_options(spark, morrow, tmp_path):
    options = "--interval 3d --no-sequential --no-classes --technique 9"
    with pytest.warns(UserWarning, match="unknown filling technique"):
        morrow(f"prepare ~/exports ~/out --spec ~/spec.json {options}")
    prepared_df = spark.read.parquet(f"{tmp_path}/out/sets")
    assert {row.split for row in prepared_df.collect()} == {"train", "pred"}
    assert dict(prepared_df.dtypes)["label"] == "double" and prepared_df.count() < 30


def test_backtest_can_use_variables_missing_from_spec(spark, morrow, tmp_path, capsys):
    (tmp_path / "bare.json").write_text('{"target": "sleep"}')
    morrow("load ~/exports ~/log")
    morrow("backtest ~/log ~/out --spec ~/bare.json --all-variables --refit-every 2w")
    assert "persistence" in capsys.readouterr().out
    assert spark.read.parquet(f"{tmp_path}/out/variables").first().variable == "coffee"


def test_correlate_explain_and_rules_report_discovered_variables(
    spark, morrow, tmp_path
):
    morrow("correlate ~/exports ~/out --spec ~/spec.json --no-classes")
    options = "--spec ~/spec.json --all-variables"
    morrow(
        f"""explain ~/out/log ~/why {options} --settings '{{"trees": 3, "bins": 16}}'"""
    )
    morrow(f"rules ~/out/log ~/tree {options} --depth 1")
    correlations, explanations, rules = (
        spark.read.parquet(f"{tmp_path}/{table}").collect()
        for table in ("out/correlations", "why/explanation", "tree/rules")
    )
    features = {row.feature for row in explanations}
    assert [row.variable for row in correlations] == ["coffee"] and {
        "coffee",
        "cups_3d",
    } < features
    assert [rule.feature in features for rule in sorted(rules)] == [True, False, False]


def test_forecast_accepts_model_settings(morrow, capsys):
    morrow("load ~/exports ~/log")
    settings = """--settings '{"criterion": "absolute", "trees": 5}'"""
    morrow(f"forecast personal ~/log ~/out --spec ~/spec.json --no-classes {settings}")
    assert "mape" in capsys.readouterr().out


def test_refresh_and_watch(morrow, awkward_dir, capsys):
    log_path = f"{awkward_dir}/observations.parquet"
    uploads_path = f"{awkward_dir}/late_uploads.parquet"
    morrow(f"refresh log {log_path} {uploads_path} ~/merged")
    morrow("watch summary ~/merged ~/summary")
    assert "latest_time" in capsys.readouterr().out
