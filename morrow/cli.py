"""Profile, prepare and forecast per-person observation logs on Apache Spark."""

import json
import logging
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from morrow.functions.intervals import Interval
from morrow.functions.ordinal import CLASS_STEP, SMOOTHING
from morrow.models.forest.rules import DEFAULT_RULE_DEPTH
from morrow.models.gated.enrolment import SHRINKAGE
from morrow.models.gated.model import GatedModel
from morrow.models.gated.settings import GatedSettings
from morrow.models.gated.training import FINAL_EPOCHS, SEARCH_EPOCHS, SEARCH_TRIALS
from morrow.models.selection import best_settings
from morrow.operators.impute import Technique
from morrow.plans import comparison, forests, from_csv, networks, refresh
from morrow.plans.prepare import Preparation, discover_variables
from morrow.plans.settlement import reconcile_forecast
from morrow.session import start_session
from morrow.sources.files import exists
from morrow.sources.tables import LOG_SCHEMA, SCHEMAS, write_parquet
from morrow.spec import MOOD_STUDY, PanelSpec
from morrow.streaming import aggregates
from morrow.streaming.forecasts import StreamingForecasts
from morrow.streaming.ingest import CsvIngest
from morrow.streaming.latest_features import LatestFeatures
from morrow.streaming.runner import read_file_stream

Job = Callable[[SparkSession, Namespace], DataFrame]

_PATH_HELP = {
    "exports": "folder of CSV files",
    "log": "Parquet log, or the output of `load`",
    "uploads": "Parquet table of late uploads",
    "inbox": "folder in which new files appear",
    "model": "the `model` folder in the output of `forecast`",
    "forecast": "the `forecast` folder in the output of `forecast` or `rescore`",
    "output": "folder for the results",
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one job and print the first rows of its main result."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("morrow").setLevel(logging.INFO)
    options.job(start_session(), options).show()


def _load(spark: SparkSession, options: Namespace) -> DataFrame:
    """Add new CSV exports to a typed log, setting aside the lines that do not fit."""
    return from_csv.load_csv(spark, options.exports, options.output)


def _explore(spark: SparkSession, options: Namespace) -> DataFrame:
    """Report on the size, gaps, ranges and trends of CSV exports."""
    paths = options.exports, options.output
    return from_csv.explore_csv(spark, *paths, options.spec, options.interval)


def _prepare(spark: SparkSession, options: Namespace) -> DataFrame:
    """Turn CSV exports into scaled training, validation and prediction sets."""
    how = _build_preparation(options, options.sequential)
    return from_csv.prepare_csv(
        spark, options.exports, options.output, how, options.all_variables
    )


def _correlate(spark: SparkSession, options: Namespace) -> DataFrame:
    """Prepare CSV exports with all their variables, and rank those by their link to the label."""
    how = _build_preparation(options, sequential=True)
    links = from_csv.correlate_csv(spark, options.exports, options.output, how)
    return links.orderBy(F.abs("correlation").desc())


def _tune(spark: SparkSession, options: Namespace) -> DataFrame:
    """Search for the best settings of a forest or a network."""
    log, how = _load_log_and_preparation(spark, options, options.kind == "network")
    if options.kind == "network":
        base = GatedSettings(learners=options.learners)
        search = networks.tune(
            log, options.output, how, options.trials, options.epochs, base
        )
    else:
        tune = forests.tune_classifier if how.classes else forests.tune_regressor
        search = tune(log, options.output, how=how)
    return search.filter("is_best")


def _forecast(spark: SparkSession, options: Namespace) -> DataFrame:
    """Train and validate a model, and forecast each person's next period."""
    log, how = _load_log_and_preparation(spark, options, options.kind == "network")
    if options.kind == "network":
        forecast = partial(
            networks.forecast, epochs=options.epochs, keep_best=options.keep_best
        )
        settings = GatedSettings()
    elif options.kind == "personal":
        forecast = forests.forecast_personal
        settings = (
            forests.BALANCED_CLASSIFIER if how.classes else forests.PERSONAL_SQUARED
        )
    else:
        forecast = forests.forecast_pooled
        settings = (
            forests.BALANCED_CLASSIFIER if how.classes else forests.POOLED_REGRESSOR
        )
    if options.tuned:
        settings = best_settings(
            spark.read.parquet(f"{options.tuned}/search"), settings
        )
    forecast(
        log, options.output, settings=replace(settings, **options.settings), how=how
    )
    return spark.read.parquet(f"{options.output}/metrics")


def _explain(spark: SparkSession, options: Namespace) -> DataFrame:
    """Fit the pooled forest and rank the features that its forecasts rest on."""
    log, how = _load_log_and_preparation(spark, options, sequential=False)
    settings = forests.BALANCED_CLASSIFIER if how.classes else forests.POOLED_REGRESSOR
    settings = replace(settings, **options.settings)
    return forests.explain_pooled(log, options.output, settings, how).orderBy(
        desc("importance")
    )


def _rules(spark: SparkSession, options: Namespace) -> DataFrame:
    """Grow one decision tree with exact splits for everybody, and list its rules."""
    log, how = _load_log_and_preparation(spark, options, sequential=False)
    rules = forests.tree_rules(log, options.depth, how)
    return write_parquet(rules, f"{options.output}/rules").orderBy("node")


def _compare(spark: SparkSession, options: Namespace) -> DataFrame:
    """Rank all forests and networks on the same held-out days, and keep the winner's forecast."""
    log, how = _load_log_and_preparation(spark, options, sequential=False)
    return comparison.select_best(log, options.output, how, options.tuned).orderBy(
        "place"
    )


def _backtest(spark: SparkSession, options: Namespace) -> DataFrame:
    """Replay the log, refitting each person's forest, or one for everybody, as time goes by."""
    log, how = _load_log_and_preparation(spark, options, sequential=False)
    regressor = forests.PRUNED_REGRESSOR if options.pooled else forests.PERSONAL_SQUARED
    settings = forests.BALANCED_CLASSIFIER if how.classes else regressor
    forests.backtest(
        log, options.output, settings, how, options.refit_every, options.pooled
    )
    return spark.read.parquet(f"{options.output}/metrics")


def _rescore(spark: SparkSession, options: Namespace) -> DataFrame:
    """Forecast from a newer log with a saved model, without training again."""
    rescore = networks.rescore if options.kind == "network" else forests.rescore
    return rescore(_read_log(spark, options.log), options.model, options.output)


def _enrol(spark: SparkSession, options: Namespace) -> DataFrame:
    """Give a saved network embeddings for the people that it lacks, and change nothing else."""
    model = GatedModel.load(spark, options.model)
    how = Preparation.load(spark, options.model)
    log = _read_log(spark, options.log)
    return networks.enrol(
        model, log, options.output, how, options.shrinkage, options.alpha
    )


def _settle(spark: SparkSession, options: Namespace) -> DataFrame:
    """Compare stored forecasts with what a newer log reports for those periods."""
    forecast = spark.read.parquet(options.forecast)
    log = _read_log(spark, options.log)
    classes = dict(forecast.dtypes)["predicted"] == "int"
    reconcile_forecast(
        forecast,
        log,
        options.output,
        replace(_build_preparation(options, False), classes=classes),
    )
    return spark.read.parquet(f"{options.output}/summary")


def _refresh(spark: SparkSession, options: Namespace) -> DataFrame:
    """Apply the late uploads that a stored table lacks."""
    log = spark.read.parquet(options.log)
    uploads = spark.read.parquet(options.uploads)
    if options.kind == "log":
        return refresh.refresh_log(log, uploads, options.output)
    if options.kind == "daily-values":
        return refresh.refresh_daily_values(log, uploads, options.output, options.spec)
    return refresh.refresh_features(
        log, uploads, options.output, _build_preparation(options, False)
    )


def _watch(spark: SparkSession, options: Namespace) -> DataFrame:
    """Keep a table current while files arrive. Started again, it goes on where it stopped."""
    if options.kind == "exports":
        ingest = CsvIngest(spark, options.output)
        ingest.start(options.inbox, options.every).awaitTermination()
        return ingest.log()
    live, schema = {
        "panel": (
            aggregates.live_panel(spark, options.output, options.spec),
            LOG_SCHEMA,
        ),
        "summary": (
            aggregates.live_variable_summary(spark, options.output),
            LOG_SCHEMA,
        ),
        "features": (LatestFeatures(spark, options.output, options.spec), LOG_SCHEMA),
        "errors": (
            aggregates.live_daily_error(spark, options.output),
            SCHEMAS["scored_days"],
        ),
    }[options.kind]
    live.start(
        read_file_stream(spark, options.inbox, schema), options.every
    ).awaitTermination()
    return live.read()


def _follow(spark: SparkSession, options: Namespace) -> DataFrame:
    """Keep each person's forecast by a saved network current while files arrive."""
    model = GatedModel.load(spark, options.model)
    how = Preparation.load(spark, options.model)
    live = StreamingForecasts(spark, options.output, model, how)
    live.start(
        read_file_stream(spark, options.inbox, LOG_SCHEMA), options.every
    ).awaitTermination()
    return live.read()


def _load_log_and_preparation(
    spark: SparkSession, options: Namespace, sequential: bool
) -> tuple[DataFrame, Preparation]:
    log = _read_log(spark, options.log)
    how = _build_preparation(options, sequential)
    if options.all_variables:
        how = discover_variables(log, options.output, how)
    return log, how


def _read_log(spark: SparkSession, path: str) -> DataFrame:
    is_loaded = exists(spark, f"{path}/progress")
    return CsvIngest(spark, path).log() if is_loaded else spark.read.parquet(path)


def _build_preparation(options: Namespace, sequential: bool) -> Preparation:
    return Preparation(
        spec=options.spec,
        interval=options.interval,
        classes=options.classes,
        class_step=options.class_step,
        technique=options.technique,
        across_ids=options.across_ids,
        sequential=sequential,
    )


def _read_spec(path: str) -> PanelSpec:
    return PanelSpec.from_dict(json.loads(Path(path).read_text()))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("morrow", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="job")
    spec = _build_spec_parser()
    how = _build_preparation_parser()
    found = ArgumentParser(add_help=False)
    found.add_argument(
        "--all-variables",
        action="store_true",
        help="also use variables that the spec lacks",
    )

    def add(
        job: Job, kinds: str, paths: str, *shared: ArgumentParser
    ) -> ArgumentParser:
        name = job.__name__.lstrip("_")
        summary = job.__doc__
        command = commands.add_parser(
            name, help=summary, description=summary, parents=shared
        )
        command.set_defaults(job=job)
        if kinds:
            command.add_argument("kind", choices=kinds.split())
        for path in paths.split():
            command.add_argument(path, help=_PATH_HELP[path])
        return command

    add(_load, "", "exports output")
    explore = add(_explore, "", "exports output", spec)
    explore.add_argument(
        "--interval",
        type=Interval.parse,
        default="1d",
        help="period of the trends (default: 1d)",
    )

    prepare = add(_prepare, "", "exports output", spec, how, found)
    prepare.add_argument(
        "--sequential",
        action=BooleanOptionalAction,
        default=True,
        help="add day gaps and a validation set, as networks need (default: yes)",
    )

    add(_correlate, "", "exports output", spec, how)

    tune = add(_tune, "forest network", "log output", spec, how, found)
    tune.add_argument(
        "--trials", type=int, default=SEARCH_TRIALS, help="networks to try"
    )
    tune.add_argument(
        "--epochs", type=int, default=SEARCH_EPOCHS, help="epochs per network"
    )
    tune.add_argument(
        "--learners",
        type=int,
        default=GatedSettings.learners,
        help="copies trained side by side",
    )

    forecast = add(_forecast, "forest personal network", "log output", spec, how, found)
    forecast.add_argument(
        "--tuned", help="take the settings from this output of `tune`"
    )
    for fit in (forecast, add(_explain, "", "log output", spec, how, found)):
        fit.add_argument(
            "--settings",
            type=json.loads,
            default={},
            help='model settings, such as {"trees": 50}',
        )
    forecast.add_argument(
        "--epochs", type=int, default=FINAL_EPOCHS, help="epochs of a network"
    )
    forecast.add_argument(
        "--keep-best",
        action=BooleanOptionalAction,
        default=True,
        help="keep a network's best epoch rather than its last (default: yes)",
    )

    rules = add(_rules, "", "log output", spec, how, found)
    rules.add_argument(
        "--depth",
        type=int,
        default=DEFAULT_RULE_DEPTH,
        help="most conditions in a rule",
    )

    compare = add(_compare, "", "log output", spec, how, found)
    compare.add_argument(
        "--tuned", help="reuse the searches in this output of `compare`"
    )
    backtest = add(_backtest, "", "log output", spec, how, found)
    backtest.add_argument(
        "--refit-every",
        type=Interval.parse,
        default="1w",
        help="time between fits (default: 1w)",
    )
    backtest.add_argument(
        "--pooled", action="store_true", help="fit one forest for everybody"
    )

    add(_rescore, "forest network", "log model output")
    enrol = add(_enrol, "", "log model output")
    enrol.add_argument(
        "--shrinkage",
        type=float,
        default=SHRINKAGE,
        help="pull of new embeddings toward zero",
    )
    enrol.add_argument(
        "--alpha", type=float, default=SMOOTHING, help="label smoothing of a classifier"
    )
    add(_settle, "", "log forecast output", spec, how)
    add(_refresh, "log daily-values features", "log uploads output", spec, how)

    watch = add(_watch, "exports panel summary features errors", "inbox output", spec)
    for stream in (watch, add(_follow, "", "inbox model output")):
        stream.add_argument(
            "--every", help='such as "1 minute" (default: stop once caught up)'
        )
    return parser


def _build_spec_parser() -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    options.add_argument(
        "--spec",
        type=_read_spec,
        default=MOOD_STUDY,
        help="JSON file with the roles of the variables (default: the mood study's)",
    )
    return options


def _build_preparation_parser() -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    options.add_argument(
        "--interval",
        type=Interval.parse,
        default="1d",
        help="period length (default: 1d)",
    )
    options.add_argument(
        "--technique",
        type=Technique.parse,
        default=Technique.INTERPOLATE,
        help="gap filling: interpolate (1, the default), decay (2), carry (3) or causal",
    )
    options.add_argument(
        "--across-ids",
        action="store_true",
        help="let gap filling reach into other people's rows",
    )
    options.add_argument(
        "--classes",
        action=BooleanOptionalAction,
        default=True,
        help="forecast ordinal classes rather than values (default: yes)",
    )
    options.add_argument(
        "--class-step",
        type=float,
        default=CLASS_STEP,
        help="class width (default: %(default)s)",
    )
    return options
