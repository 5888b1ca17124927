"""Shared pytest fixtures for the Spark session and test data."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame, SparkSession

from barloom.operators.sizing import BROADCAST_SETTING
from barloom.operators.skew import HOT_ROWS_SETTING
from barloom.session import CHECKPOINT_SETTING, build_session
from barloom.sources.files import HadoopDirectory
from barloom.sources.tables import Table, TableVersion
from barloom.sources.warehouse import Warehouse
from tests import awkward
from tests.samples import make_arrow_table

# Force small inputs through the code paths normally used only for very large or skewed tables.
LARGE_DATA_SETTINGS = {
    BROADCAST_SETTING: "-1",
    HOT_ROWS_SETTING: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


class TableIOStats(NamedTuple):
    """Partitions read, partitions rewritten and number of rows written, each keyed by table name."""

    read: dict[str, set]
    written: dict[str, set]
    rows_written: Counter


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        CHECKPOINT_SETTING: str(tmp_dir / "shared"),
        "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone with DST to verify that results don't depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.leafNodeDefaultParallelism": "3",
        "spark.sql.ui.explainMode": "simple",
        "spark.driver.memory": "4g",
        # Tests are too short to benefit from the optimizing (C2) JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the data sets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def frame(spark: SparkSession) -> Callable[[str, Iterable[tuple]], DataFrame]:
    """Return a factory that builds a DataFrame from tuples, given a DDL schema or a declared input table name."""
    return lambda schema, rows=(): spark.createDataFrame(
        *make_arrow_table(schema, rows)
    )


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def stop_before_commit(monkeypatch: pytest.MonkeyPatch) -> Callable[[str], None]:
    """Return a function that injects a failure into the next write to a given 'layer.table'.

    The write raises InterruptedError after its data files are written but before it commits.
    """

    def inject_failure(table_name: str) -> None:
        original_create_json = HadoopDirectory.create_json
        pending = [table_name.replace(".", "/") + "/versions"]

        def failing_create_json(
            directory: HadoopDirectory, file: str, content: object
        ) -> None:
            if pending and directory.uri.endswith(pending[0]):
                raise InterruptedError(f"stopped before {pending.pop()}")
            original_create_json(directory, file, content)

        monkeypatch.setattr(HadoopDirectory, "create_json", failing_create_json)

    return inject_failure


@pytest.fixture
def traffic(monkeypatch: pytest.MonkeyPatch) -> Callable[[], TableIOStats]:
    """Return a function that starts recording partition reads and writes for each table."""

    def start_recording() -> TableIOStats:
        stats = TableIOStats(defaultdict(set), defaultdict(set), Counter())
        original_scan = Table._scan
        original_write = Table._write

        def scan_spy(
            table: Table, version: TableVersion, folders: list[str], bookkeeping: bool
        ) -> DataFrame:
            stats.read[Path(table.path).name] |= {
                version.folders[folder] for folder in folders
            }
            return original_scan(table, version, folders, bookkeeping)

        def write_spy(table: Table, base_version: TableVersion, *args: object) -> int:
            table_name = Path(table.path).name
            rows_written = original_write(table, base_version, *args)
            stats.written[table_name] |= Table(
                table.spark, table.path
            ).parts_changed_since(base_version.number)
            stats.rows_written[table_name] += rows_written
            return rows_written

        monkeypatch.setattr(Table, "_scan", scan_spy)
        monkeypatch.setattr(Table, "_write", write_spy)
        return stats

    return start_recording


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Disable broadcast joins, and salt or chunk every key with more than two rows."""
    for key, value in LARGE_DATA_SETTINGS.items():
        spark.conf.set(key, value)
    yield
    for key in LARGE_DATA_SETTINGS:
        spark.conf.unset(key)


@pytest.fixture(params=["small", "large"])
def at_any_size(request: pytest.FixtureRequest) -> None:
    """Run a test once with the default settings and once with :func:`as_if_large`."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(
    scope="session",
    params=os.environ.get("TEST_DATA_SETS", "awkward,sf0.001").split(","),
)
def data_dir(
    request: pytest.FixtureRequest,
    tmp_path_factory: pytest.TempPathFactory,
    spark: SparkSession,
) -> str:
    """Return each dataset's path: the synthetic 'awkward' or 'empty' tables, or a directory under :func:`data_root`."""
    synthetic_datasets = {"awkward": awkward.TABLES, "empty": awkward.EMPTY_TABLES}
    if request.param in synthetic_datasets:
        return str(
            awkward.write_tables(
                tmp_path_factory.mktemp(request.param),
                synthetic_datasets[request.param],
            )
        )
    return str(request.getfixturevalue("data_root") / request.param)
