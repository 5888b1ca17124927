"""Run barloom's jobs on a warehouse. The exit status is 1 if a job or a check fails, for any scheduler."""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from barloom.jobs import build, daily, incremental, loads
from barloom.learning import direction, returns
from barloom.learning.examples import get_latest_features, next_bar_examples
from barloom.plans.marts import BAR_KEY
from barloom.quality.suite import (
    BUNDLED_SUITES,
    load_bundled_suite,
    parse_suite,
    run_checks,
)
from barloom.session import build_session
from barloom.sources.downloads import read_downloads
from barloom.sources.files import ConcurrentWriteError
from barloom.sources.schemas import (
    read_with_inferred_schema,
    read_with_schema_validation,
)
from barloom.sources.seeds import load_seed
from barloom.sources.warehouse import Warehouse, publish_view
from barloom.store.feature_store import FeatureStore
from barloom.store.views import PRICE_FEATURES, UnknownFeatureError
from barloom.streaming.jobs import STREAM_JOBS

log = logging.getLogger(__name__)

# For each kind of landed data, the declared table that it is read as and the load that takes it.
LOADERS = {
    "prices": ("price_files", loads.load_price_files),
    "stage": ("stock_prices_stage", loads.merge_price_stage),
    "macro": ("macro_payloads", loads.load_macro),
    "companies": ("company_payloads", loads.load_companies),
}
PREVIEW_ROWS = 50


class ChecksFailedError(RuntimeError):
    """At least one check of a suite ended in an error."""


# The failures that come from the arguments or the data, and need no traceback to be understood.
EXPECTED_ERRORS = (
    AnalysisException,
    build.BuildError,
    ChecksFailedError,
    ConcurrentWriteError,
    FileNotFoundError,
    UnknownFeatureError,
    ValueError,
)


def _write_or_show(rows: DataFrame, args: Namespace) -> None:
    if args.out:
        rows.write.parquet(args.out)
    else:
        rows.show(PREVIEW_ROWS, truncate=False)


def _read_landed_files(
    warehouse: Warehouse, args: Namespace, *kinds: str
) -> list[DataFrame]:
    return [
        read_with_schema_validation(
            warehouse.spark, getattr(args, kind), LOADERS[kind][0]
        )
        for kind in kinds
    ]


def _read_close_prices(warehouse: Warehouse) -> DataFrame:
    return warehouse.read("mart.fct_daily_prices").select(*BAR_KEY, "close")


def _init(warehouse: Warehouse, args: Namespace) -> None:
    """Start the three raw tables from existing Parquet data, without copying it."""
    warehouse.import_raw(args.data_dir)


def _load(warehouse: Warehouse, args: Namespace) -> None:
    """Merge landed price files, staged bars, macro answers or company answers into their raw table."""
    spark, (name, load) = warehouse.spark, LOADERS[args.kind]
    rows = (
        read_downloads(spark.read, args.path, name)
        if args.plain
        else read_with_schema_validation(spark, args.path, name)
    )
    load(warehouse, rows)


def _merge(warehouse: Warehouse, args: Namespace) -> None:
    """Merge the bars that the stream of price files has staged into the raw prices."""
    loads.report_load(loads.RAW_PRICES, loads.merge_file_stage(warehouse), {})


def _rejects(warehouse: Warehouse, args: Namespace) -> None:
    """List the downloads that must be fetched again."""
    landed = _read_landed_files(warehouse, args, "prices", "macro", "companies")
    _write_or_show(loads.list_landing_rejects(warehouse, *landed), args)


def _seed(warehouse: Warehouse, args: Namespace) -> None:
    """Replace the table seeds.NAME by CSV files."""
    load_seed(warehouse, args.name, args.path, dict(args.type))


def _build(warehouse: Warehouse, args: Namespace) -> None:
    """Rebuild the staging, mart and feature models, or the named ones and those they read."""
    build.build_models(warehouse, args.select)


def _publish(warehouse: Warehouse, args: Namespace) -> None:
    """Put the staging views into Spark's catalog, where other sessions see the current raw data through them."""
    for view in build.publish_staging_views(warehouse, args.schema_prefix).values():
        print(view)


def _check(warehouse: Warehouse, args: Namespace) -> None:
    """Run a suite of data checks."""
    is_bundled = args.suite in BUNDLED_SUITES
    suite = (
        load_bundled_suite(args.suite)
        if is_bundled
        else parse_suite(Path(args.suite).read_text("utf-8"))
    )

    def relation(name: str) -> DataFrame:
        if name in build.MODELS:
            return build.open_model(warehouse, name)
        if args.data_dir and "." not in name:
            return read_with_inferred_schema(warehouse.spark, args.data_dir, name)
        return warehouse.read(name)

    relations = {
        name: relation(name)
        for name in {name for check in suite for name in check.relations}
    }
    report = run_checks(relations, suite, warehouse if args.keep_failures else None)
    _write_or_show(report.to_frame(warehouse.spark), args)
    if report.failed:
        raise ChecksFailedError(
            f"these checks ended in an error: {', '.join(report.errors)}"
        )


def _features(warehouse: Warehouse, args: Namespace) -> None:
    """Append new days to the feature table, or refresh whatever the loads have changed since its build."""
    {"append": incremental.append_features, "refresh": incremental.refresh_features}[
        args.how
    ](warehouse)


def _materialize(warehouse: Warehouse, args: Namespace) -> None:
    """Copy the feature rows since the last run into the latest-feature store."""
    FeatureStore(warehouse).materialize(PRICE_FEATURES.name, args.end, full=args.full)


def _historical(warehouse: Warehouse, args: Namespace) -> None:
    """Build a training set for Parquet rows of ticker and event_timestamp. Other columns pass through."""
    requests = warehouse.spark.read.parquet(args.requests)
    _write_or_show(FeatureStore(warehouse).historical(requests, args.features), args)


def _online(warehouse: Warehouse, args: Namespace) -> None:
    """Look up the current features of Parquet rows with a ticker."""
    entities = warehouse.spark.read.parquet(args.entities)
    _write_or_show(
        FeatureStore(warehouse).online(
            entities, args.features, args.now, with_times=True
        ),
        args,
    )


def _daily(warehouse: Warehouse, args: Namespace) -> None:
    """Do the whole evening run, from price files or from a stage. Failing checks are logged but don't fail it."""
    run, prices = (
        (daily.run_evening, "stage")
        if args.stage
        else (daily.run_evening_from_downloads, "prices")
    )
    run(
        warehouse,
        *_read_landed_files(warehouse, args, prices, "macro", "companies"),
        args.end,
    )


def _stream(warehouse: Warehouse, args: Namespace) -> None:
    """Run a streaming job on the files in a landing folder that it hasn't seen yet."""
    reading = {"files_per_batch": args.files_per_batch, "plain": args.plain}
    STREAM_JOBS[args.job].start(
        warehouse, args.landing, args.every, **reading
    ).awaitTermination()


def _train(warehouse: Warehouse, args: Namespace) -> None:
    """Fit and save the return and direction models, and log their errors from the cutoff on."""
    examples = warehouse.store(
        "features.next_bar_examples", next_bar_examples(_read_close_prices(warehouse))
    )
    returns.train_return_model(warehouse, examples, args.cutoff)
    direction.train_direction_model(warehouse, examples, args.cutoff)


def _predict(warehouse: Warehouse, args: Namespace) -> None:
    """Forecast each ticker's next bar with the saved models."""
    forecasts = {
        "expected_return": returns.load_return_model(warehouse).prediction(),
        "p_up": direction.load_direction_model(warehouse).probability(),
    }
    _write_or_show(
        get_latest_features(_read_close_prices(warehouse))
        .withColumns(forecasts)
        .select(*BAR_KEY, *forecasts),
        args,
    )


def _sql(warehouse: Warehouse, args: Namespace) -> None:
    """Run a Spark SQL query, in which the table or view layer.name is called layer_name."""
    for name in warehouse.table_names():
        publish_view(name, warehouse.read(name))
    build.open_models(warehouse)
    _write_or_show(warehouse.spark.sql(args.query), args)


def _compact(warehouse: Warehouse, args: Namespace) -> None:
    """Gather the many small folders that appends and streams leave in a table."""
    log.info("%s: rewrote %d rows", args.table, warehouse.table(args.table).compact())


def _tables(warehouse: Warehouse, args: Namespace) -> None:
    """List the stored tables with their versions, or the data folders that no job needs any more."""
    if args.unused:
        lines = incremental.unused_folders(warehouse)
    else:
        lines = [
            f"{name}\t{warehouse.table(name).version_number()}"
            for name in warehouse.table_names()
        ]
    for line in lines:
        print(line)


def _moment(text: str) -> datetime:
    """A wall-clock time. 'now' and times with an offset are taken in UTC."""
    moment = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="barloom", description=__doc__)
    parser.add_argument(
        "--warehouse", required=True, help="the folder that holds the tables"
    )
    parser.add_argument(
        "--master", help="the Spark master; by default the one that spark-submit sets"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable[[Warehouse, Namespace], None], delivers: bool = False
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        if delivers:
            sub.add_argument(
                "--out",
                help="a new folder for the result as Parquet; else a preview is shown",
            )
        return sub

    moment = {
        "type": _moment,
        "default": "now",
        "help": "an ISO time; by default now, in UTC",
    }
    plain = {
        "action": "store_true",
        "help": "read one download per file, such as ACME.csv, not Parquet",
    }
    features = {
        "nargs": "+",
        "default": PRICE_FEATURES.references(),
        "metavar": "VIEW:FEATURE",
    }

    sub = command(_init)
    sub.add_argument(
        "data_dir",
        help="holds stock_prices, company_info and economic_indicators .parquet",
    )

    sub = command(_load)
    sub.add_argument("kind", choices=LOADERS)
    sub.add_argument("path")
    sub.add_argument("--plain", **plain)

    command(_merge)

    sub = command(_rejects, delivers=True)
    for kind in ("prices", "macro", "companies"):
        sub.add_argument(f"--{kind}", required=True, metavar="PATH")

    sub = command(_seed)
    sub.add_argument("name")
    sub.add_argument("path")
    sub.add_argument(
        "--type", nargs=2, action="append", default=[], metavar=("COLUMN", "TYPE")
    )

    sub = command(_build)
    sub.add_argument("--select", nargs="+", choices=build.MODELS, metavar="MODEL")

    sub = command(_publish)
    sub.add_argument(
        "--schema-prefix",
        default="",
        help="put before the schema names raw and staging",
    )

    sub = command(_check, delivers=True)
    sub.add_argument(
        "--suite", default="models", help=f"one of {BUNDLED_SUITES}, or a TOML file"
    )
    sub.add_argument(
        "--data-dir",
        help="where to find relations that are neither a model nor a layer.table",
    )
    sub.add_argument(
        "--keep-failures",
        action="store_true",
        help="store the failing rows as failures.NAME",
    )

    sub = command(_features)
    sub.add_argument("how", choices=("append", "refresh"))

    sub = command(_materialize)
    sub.add_argument("--end", **moment)
    sub.add_argument(
        "--full",
        action="store_true",
        help="also take in corrections behind the watermark",
    )

    sub = command(_historical, delivers=True)
    sub.add_argument("requests")
    sub.add_argument("--features", **features)

    sub = command(_online, delivers=True)
    sub.add_argument("entities")
    sub.add_argument("--features", **features)
    sub.add_argument("--now", **moment)

    sub = command(_daily)
    prices = sub.add_mutually_exclusive_group(required=True)
    prices.add_argument("--prices", metavar="PATH", help="downloaded price files")
    prices.add_argument("--stage", metavar="PATH", help="bars that are staged already")
    for kind in ("macro", "companies"):
        sub.add_argument(f"--{kind}", required=True, metavar="PATH")
    sub.add_argument("--end", **moment)

    sub = command(_stream)
    sub.add_argument("job", choices=STREAM_JOBS)
    sub.add_argument("landing")
    sub.add_argument(
        "--every", help="keep polling, such as '1 minute'; else stop once caught up"
    )
    sub.add_argument("--files-per-batch", type=int)
    sub.add_argument("--plain", **plain)

    sub = command(_train)
    sub.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        required=True,
        help="the first held-out day",
    )

    command(_predict, delivers=True)

    sub = command(_sql, delivers=True)
    sub.add_argument("query")

    sub = command(_compact)
    sub.add_argument("table", metavar="LAYER.TABLE")

    sub = command(_tables)
    sub.add_argument("--unused", action="store_true")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, in the active Spark session if there is one, and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("barloom").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    try:
        args.run(Warehouse(spark, args.warehouse), args)
    except EXPECTED_ERRORS as error:
        log.error("%s", error)
        return 1
    return 0
