"""Tests for table storage, seeds, the catalog and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext

from barloom import session
from barloom.operators.reshape import pivot_columns
from barloom.operators.upsert import MergeRule
from barloom.sources import catalog, seeds
from barloom.sources.files import ConcurrentWriteError
from barloom.sources.schemas import SchemaError, read_with_schema_validation
from barloom.sources.tables import Table
from barloom.sources.warehouse import split_table_name
from tests.compare import assert_rows
from tests.samples import day, write_parquet

SCHEMA = "key string, date string, x int"
MERGE_RULE = MergeRule(["key", "date"])
ROWS = [
    ("a", "2024-01-31", 1),
    ("a", "2024-02-01", 2),
    ("a", "not a day", 3),
    ("a", None, 4),
]


@pytest.fixture
def table(spark, frame, tmp_path):
    monthly_table = Table(
        spark, str(tmp_path / "main" / "table"), "date", months_per_period=1
    )
    monthly_table.replace(frame(SCHEMA, ROWS), {"note": "first"})
    return monthly_table


def get_input_files(df):
    return set(df.inputFiles())


def test_merge_rewrites_only_affected_partitions(table, frame):
    files_before = get_input_files(table.read())
    assert (
        table.merge(
            frame(SCHEMA, [("a", "2024-02-01", 9), ("b", "2024-03-01", 8)]), MERGE_RULE
        )
        == 2
    )
    assert_rows(
        table.read(),
        [ROWS[0], *ROWS[2:], ("a", "2024-02-01", 9), ("b", "2024-03-01", 8)],
    )
    assert [
        Path(file).parent.name for file in files_before - get_input_files(table.read())
    ] == ["_period=202402"]
    assert [Path(directory).name for directory in table.unused_folders()] == [
        "_period=202402"
    ]
    assert table.unused_folders(keep_from=1) == []


@pytest.mark.usefixtures("at_any_size")
def test_merge_skips_unchanged_partitions(table, frame, traffic):
    io_stats = traffic()
    assert (
        table.merge(frame(SCHEMA, ROWS[:3]), MERGE_RULE) == 0
        and table.version_number() == 1
    )
    assert (
        table.merge(frame(SCHEMA, [ROWS[0], ("a", "2024-02-01", None)]), MERGE_RULE)
        == 1
    )
    assert io_stats.written == {"table": {202402}}


def test_preserves_columns_with_leading_underscore(warehouse, frame, tmp_path):
    (tmp_path / "tools.csv").write_text("_id,_3d_print,_position,name\n1,yes,top,a\n")
    assert seeds.load_seed(
        warehouse, "tools", str(tmp_path / "tools.csv"), {}
    ).first() == ("1", "yes", "top", "a")
    pivot_df = frame("kind string", [("3D print",)]).agg(
        *pivot_columns("kind", ["3D print"])
    )
    assert warehouse.store("mart.kinds", pivot_df).first().asDict() == {"_3d_print": 1}


def test_read_days_prunes_partitions(table):
    february_df = table.read_days(day("2024-02-01"))
    assert_rows(february_df, [ROWS[1]])
    assert {Path(file).parent.name for file in get_input_files(february_df)} == {
        "_period=202402"
    }
    assert table.last_day() == day("2024-02-01")


def test_empty_writes_do_not_commit(table, frame):
    assert table.merge(frame(SCHEMA), MERGE_RULE) == table.append(frame(SCHEMA)) == 0
    assert table.version_number() == 1


def test_task_failure_leaves_table_unchanged(table):
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(
            table.read().selectExpr("key", "date", "int(1 / (x - 4)) AS x"),
            {"note": "second"},
        )
    assert_rows(table.read(), ROWS)
    assert table.properties == {"note": "first"}


@pytest.mark.usefixtures("as_if_large")
def test_task_retries_do_not_lose_or_duplicate_rows(spark, table):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError("lost this attempt")

    updates_df = spark.range(100, numPartitions=2).selectExpr(
        "string(id) key", "'2024-02-01' date", "1 x"
    )
    assert (
        table.merge(updates_df.mapInArrow(fail_first_attempt, SCHEMA), MERGE_RULE)
        == 101
    )
    assert table.append(updates_df.mapInArrow(fail_first_attempt, SCHEMA)) == 100
    assert_rows(table.read(), ROWS + updates_df.collect() * 2)


def test_uncommitted_write_is_not_visible(table, frame, stop_before_commit):
    stop_before_commit("main.table")
    with pytest.raises(InterruptedError):
        table.append(frame(SCHEMA, ROWS))
    assert_rows(table.read(), ROWS)


def test_readers_have_snapshot_isolation_and_stale_writers_fail(table, frame):
    snapshot_df = table.read()
    stale_table = table.pinned()
    table.replace(frame(SCHEMA))
    assert_rows(snapshot_df, ROWS)
    assert_rows(table.read(), [])
    with pytest.raises(ConcurrentWriteError):
        stale_table.append(frame(SCHEMA, ROWS))


def test_append_validates_schema_and_can_skip_existing_keys(table, frame):
    with pytest.raises(ValueError, match="can't append"):
        table.append(frame("key string, date string"))
    assert table.append_new(frame(SCHEMA, [*ROWS, ("b", None, 5)]), ["key"]) == 1


def test_compaction_rewrites_fragmented_partitions_and_preserves_rows_and_properties(
    table, frame
):
    table.append(frame(SCHEMA, ROWS[:1]))
    assert (table.compact(), table.compact()) == (2, 0)
    assert sorted(table.version().folders.values()) == [0, 202401, 202402]
    assert_rows(table.read(), ROWS + ROWS[:1])
    assert table.properties == {"note": "first"}


def test_merge_does_not_modify_external_source_files(warehouse, frame, tmp_path):
    source_path = Path(write_parquet(tmp_path / "source.parquet", SCHEMA, ROWS))
    original_bytes = source_path.read_bytes()
    table = Table(
        warehouse.spark, f"{warehouse.root}/raw/adopted", bookkeeping=["_load"]
    )
    table.adopt(str(source_path))
    table.merge(frame(f"{SCHEMA}, _load int", [("a", "2024-01-31", 7, 1)]), MERGE_RULE)
    assert_rows(table.read(), [("a", "2024-01-31", 7), *ROWS[1:]])
    assert table.read(bookkeeping=True).columns == ["key", "date", "x", "_load"]
    assert source_path.read_bytes() == original_bytes
    assert warehouse.table_names() == ["raw.adopted"]


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.read("mart.nothing")


def test_layer_names_are_trimmed_and_default_to_main():
    assert split_table_name(" mart .prices") == ("mart", "prices")
    assert split_table_name("prices") == ("main", "prices")
    with pytest.raises(ValueError, match="layer.table"):
        split_table_name("../elsewhere")


def test_schema_validation_rejects_missing_columns(spark, tmp_path):
    with pytest.raises(SchemaError, match="event_timestamp"):
        read_with_schema_validation(
            spark,
            write_parquet(tmp_path / "rows.parquet", "TICKER string", []),
            "entity_rows",
        )


def test_seed_csv_round_trip(warehouse, frame, tmp_path):
    texts = [
        ' a, "b" ',
        "back\\slash\\",
        'x\\"y',
        "line\nbreak\r\nand\rreturn",
        "\t🙂",
        "#hash",
        "null",
        '""',
    ]
    rows = [(text, " 1e1 ") for text in texts] + [("", "NaN"), (None, None)]
    seeds.write_seed(frame("text string, number string", rows), str(tmp_path / "csv"))
    loaded_df = seeds.load_seed(
        warehouse, "texts", str(tmp_path / "csv"), {"NUMBER": "double"}
    )
    assert_rows(loaded_df, [(text, 10.0) for text in texts] + [(None, None)] * 2)
    with pytest.raises(ValueError, match="no columns"):
        seeds.read_seed(warehouse.spark, str(tmp_path / "csv"), {"other": "int"})


def test_finds_relations_by_pattern_and_prefix(spark, frame):
    for schema in ("feeds_a", "feeds_b"):
        spark.sql(f"CREATE DATABASE {schema}")
    frame("id int", [(1,)]).write.saveAsTable("feeds_a.bars_1")
    frame("id int, note string", [(2, "x")]).write.saveAsTable("feeds_b.bars_2")
    spark.sql("CREATE VIEW feeds_a.barsxold AS SELECT * FROM feeds_a.bars_1")
    frame("id int").createOrReplaceTempView("bars_temporary")

    assert catalog.find_relations(spark, "feeds_a", "%OLD") == [
        ("feeds_a", "barsxold", "view")
    ]
    assert catalog.find_by_prefix(spark, "feeds_a", "BARS_") == [
        ("feeds_a", "bars_1", "table")
    ]
    relations = catalog.find_relations(spark, "FEEDS%", "bars%", exclude="%old")
    union_df = catalog.union_catalog_relations(spark, relations, include=["id", "note"])
    assert_rows(union_df, [("feeds_a.bars_1", 1, None), ("feeds_b.bars_2", 2, "x")])


def test_intermediate_data_uses_configured_checkpoint_dir(spark):
    shared_dir = spark.conf.get(session.CHECKPOINT_SETTING)
    session.checkpointed(spark.range(3))
    assert session.new_scratch_path(spark).startswith(shared_dir)
    assert shared_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_does_not_fall_back_to_local_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_SETTING):
        session.get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_cached_materializes_on_enter_and_unpersists_on_exit(spark, tmp_path):
    source_path = Path(write_parquet(tmp_path / "source.parquet", SCHEMA, ROWS))
    with session.cached(spark.read.parquet(str(source_path))) as cached_df:
        source_path.write_bytes(b"")
        assert_rows(cached_df, ROWS)
    assert not cached_df.is_cached


def test_concurrent_actions_all_finish_before_error_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
