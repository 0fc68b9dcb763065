"""CLI for running jobs from a scheduler or ``spark-submit``. ``python -m candlemill --help`` lists the commands."""

import argparse
import datetime as dt
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from candlemill.assets import ASSET_CLASSES, DECISION_TREE, LOGISTIC, MISSING_RULES
from candlemill.errors import CandlemillError
from candlemill.functions.dates import market_date
from candlemill.jobs import (
    calibration,
    coverage,
    cycle,
    daily,
    digests,
    explanation,
    features,
    label_history,
    labels,
    loading,
    prediction,
    promotion,
    revisions,
    targets,
    training,
    validation,
)
from candlemill.models.registry import STAGES
from candlemill.sources.candle_index import index_candle_files
from candlemill.sources.landing import LandingReader
from candlemill.sources.partitions import PERIOD_DIGITS
from candlemill.sources.store import Store
from candlemill.streaming import bars as bar_streams
from candlemill.streaming.digests import stream_signal_digests
from candlemill.streaming.labels import stream_label_edits, stream_top_coin_training
from candlemill.streaming.runner import TriggerConfig
from candlemill.streaming.targets import stream_penny_targets

GENERAL_OPTIONS = {"landing", "store", "period", "command", "job", "has_report"}

_STREAMS = {
    "stock-bars": bar_streams.stream_stock_bars,
    "stock-scores": bar_streams.stream_stock_scores,
    "top-coin-scores": partial(bar_streams.stream_coin_scores, asset="TOP_COIN"),
    "penny-coin-scores": partial(bar_streams.stream_coin_scores, asset="PENNY_COIN"),
    "penny-features": bar_streams.stream_penny_features,
    "top-coin-training": stream_top_coin_training,
    "label-edits": stream_label_edits,
    "penny-targets": stream_penny_targets,
    "signal-digests": stream_signal_digests,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, print its report if it has one, and return the exit code."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("candlemill").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"candlemill {options.command}").getOrCreate()
    job_options = {
        name: value
        for name, value in vars(options).items()
        if name not in GENERAL_OPTIONS
    }
    try:
        store = Store(
            spark, options.store, LandingReader(spark, options.landing), options.period
        )
        result = options.job(store, **job_options)
    except CandlemillError as error:
        print(f"candlemill: {error}", file=sys.stderr)
        return 1
    if options.has_report:
        _print_report(result)
    return 0


def _run_stream(
    store: Store,
    name: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Run a streaming query over the available files, or keep it running if a trigger interval is given."""
    _STREAMS[name](store, TriggerConfig(interval, files_per_batch)).awaitTermination()


def _restate(store: Store, **options) -> DataFrame:
    """Restate past stock runs for late-arriving and revised bars, and list the signals that change."""
    return daily.restate_stock_runs(store, **options).filter("change != 'none'")


def _walk_forward(store: Store, asset: str) -> DataFrame:
    """Evaluate the logistic model on each quarter, training only on earlier quarters."""
    return validation.walk_forward(store, asset).report


def _print_report(report_df: DataFrame) -> None:
    """Print a report as JSON Lines. Fetches one partition at a time, since some reports grow with the watch lists."""
    for row in (
        report_df.orderBy(report_df.columns[:4])
        .selectExpr("to_json(struct(*))")
        .toLocalIterator()
    ):
        print(row[0])


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Options outside ``GENERAL_OPTIONS`` are passed to the job as keyword arguments."""
    parser = argparse.ArgumentParser(
        prog="candlemill", description="Market features, models and signals on Spark."
    )
    parser.add_argument(
        "--landing",
        required=True,
        help="folder of landed <table>.parquet files; only read",
    )
    parser.add_argument(
        "--store", required=True, help="folder of the tables that jobs maintain"
    )
    parser.add_argument(
        "--period", choices=PERIOD_DIGITS, help="date partitioning of a new store"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    today = market_date(dt.datetime.now(dt.UTC))
    # Omitted options with no default here are not passed to the job, so the job's own default applies.
    option_specs = {
        "name": dict(choices=_STREAMS),
        "--asset": dict(required=True, choices=[asset.name for asset in ASSET_CLASSES]),
        "--classes": dict(required=True, help="comma-separated asset classes"),
        "--model": dict(choices=(LOGISTIC, DECISION_TREE)),
        "--stage": dict(choices=STAGES),
        "--tag": dict(help="version tag of the stored predictions"),
        "--date": dict(
            default=today, metavar="YYYYMMDD", help="default: the market's date now"
        ),
        "--dates": dict(
            default=[today],
            nargs="+",
            metavar="YYYYMMDD",
            help="default: the market's date now",
        ),
        "--first": dict(required=True, metavar="YYYYMMDD"),
        "--last": dict(required=True, metavar="YYYYMMDD"),
        "--stored-bars": dict(
            action="store_true",
            help="read the bar tables instead of the landed responses",
        ),
        "--missing": dict(
            choices=MISSING_RULES,
            help="count a missing input as -1e11, or skip its row",
        ),
        "--threshold": dict(type=float, help="the least prediction that is a signal"),
        "--margin": dict(
            type=float, help="standard errors by which a staging model must be better"
        ),
        "--since": dict(
            type=int,
            metavar="REVISION",
            help="leave out the changes up to this revision",
        ),
        "--horizons": dict(type=int, nargs="+", metavar="BARS"),
        "--interval": dict(help='time between micro-batches, such as "5 minutes"'),
        "--files-per-batch": dict(type=int),
    }

    def add_command(
        name: str, job: Callable, *options: str, has_report: bool = False
    ) -> None:
        summary = inspect.getdoc(job).split(".")[0].replace("``", "")
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        for option in options:
            subparser.add_argument(option, **option_specs[option])
        subparser.set_defaults(job=job, has_report=has_report)

    add_command("import-tables", loading.import_landed_tables, has_report=True)
    add_command("load-stock-bars", loading.load_stock_bars)
    add_command("load-coin-bars", loading.load_coin_bars)
    add_command("index-candles", index_candle_files)
    add_command(
        "missing-bars",
        coverage.missing_bar_ranges,
        "--classes",
        "--stored-bars",
        has_report=True,
    )
    add_command("refresh-penny-targets", targets.refresh_penny_targets)
    add_command("merge-targets", targets.merge_target_edits)
    add_command("append-labels", labels.append_labels)
    add_command("merge-labels", labels.merge_labels)
    add_command("delete-labels", labels.delete_labels)
    add_command("replay-label-edits", labels.replay_label_edits)
    add_command("labels-as-of", label_history.labels_as_of, "--date", has_report=True)
    add_command(
        "backfill",
        features.backfill_classes,
        "--classes",
        "--stored-bars",
        has_report=True,
    )
    add_command(
        "daily-features",
        features.build_daily_classes,
        "--classes",
        "--date",
        "--stored-bars",
        has_report=True,
    )
    add_command("train", training.train_model, "--asset", "--model", "--stage")
    add_command("promote", training.promote, "--asset", "--model")
    promotion_options = ("--classes", "--margin", "--stored-bars")
    add_command(
        "promote-if-better",
        promotion.promote_better_models,
        *promotion_options,
        has_report=True,
    )
    add_command("calibrate", calibration.calibrate, "--threshold", has_report=True)
    add_command(
        "calibrated-signals",
        calibration.calibrated_signals,
        "--dates",
        "--threshold",
        has_report=True,
    )
    add_command(
        "predict",
        prediction.predict,
        "--asset",
        "--model",
        "--stage",
        "--tag",
        "--dates",
        "--missing",
    )
    add_command("rescore", prediction.rescore, "--asset", "--model", "--stage", "--tag")
    run_options = (
        "--asset",
        "--model",
        "--stage",
        "--dates",
        "--stored-bars",
        "--missing",
    )
    add_command("daily-run", daily.daily_run, *run_options, has_report=True)
    add_command("digest", prediction.read_digests, "--dates", has_report=True)
    signal_options = (
        "--asset",
        "--model",
        "--stage",
        "--dates",
        "--threshold",
        "--missing",
    )
    add_command(
        "explain-signals", explanation.explain_signals, *signal_options, has_report=True
    )
    add_command("sync-digests", digests.sync_digests)
    add_command(
        "catch-up",
        daily.catch_up_stock_runs,
        "--first",
        "--last",
        "--stored-bars",
        has_report=True,
    )
    add_command(
        "restate", _restate, "--first", "--last", "--stored-bars", has_report=True
    )
    add_command(
        "signal-history",
        revisions.signal_history,
        "--first",
        "--last",
        "--since",
        has_report=True,
    )
    add_command(
        "explain-corrections",
        explanation.explain_corrections,
        "--first",
        "--last",
        "--since",
        has_report=True,
    )
    add_command("walk-forward", _walk_forward, "--asset", has_report=True)
    backtest_options = (
        "--classes",
        "--stage",
        "--threshold",
        "--horizons",
        "--stored-bars",
    )
    add_command("backtest", validation.backtest, *backtest_options, has_report=True)
    add_command(
        "input-drift",
        validation.input_drift,
        "--classes",
        "--stored-bars",
        has_report=True,
    )
    add_command("full-cycle", cycle.full_cycle, "--date", has_report=True)
    add_command("stream", _run_stream, "name", "--interval", "--files-per-batch")
    return parser
