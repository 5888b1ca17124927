"""End-to-end tests that invoke the CLI as a scheduler would."""

import os

import pytest

from barloom.cli import main
from barloom.queries import loads_sql, models_sql, streams_sql
from barloom.sources.warehouse import PERIOD_SETTING
from tests import awkward
from tests.compare import assert_matches_sql, assert_rows, values
from tests.samples import parse_timestamp, day, make_price_body


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    return awkward.write_tables(tmp_path_factory.mktemp("landed"), awkward.TABLES)


@pytest.fixture
def run(spark, warehouse, data):
    """Run a command against a warehouse with raw tables. '@name' expands to that table's path in the data directory."""

    def run_command(*args):
        args = [
            data / f"{arg[1:]}.parquet" if str(arg).startswith("@") else arg
            for arg in args
        ]
        return main(["--warehouse", warehouse.root, *map(str, args)])

    spark.conf.set(PERIOD_SETTING, "6")
    assert run_command("init", data) == 0
    yield run_command
    spark.conf.unset(PERIOD_SETTING)


@pytest.fixture
def result_of(spark, run, tmp_path):
    def run_and_read_output(*args):
        assert run(*args, "--out", tmp_path / args[0]) == 0
        return spark.read.parquet(str(tmp_path / args[0]))

    return run_and_read_output


def test_daily_run_populates_online_store(run, result_of, warehouse, data):
    input_args = (
        "--stage",
        "@stock_prices_stage",
        "--macro",
        "@macro_payloads",
        "--companies",
        "@company_payloads",
    )
    assert run("daily", *input_args, "--end", "2024-12-31T22:00+01:00") == 0
    assert (
        warehouse.table("online.price_features").properties["watermark"]
        == "2024-12-31T21:00:00"
    )
    assert_matches_sql(
        warehouse.read("online.price_features").drop("materialized_at"),
        models_sql.DAILY_RUN,
        data,
    )
    online_df = result_of("online", "@entity_rows", "--now", "2024-12-03T21:00")
    assert set(
        values(online_df.filter("price_features__ma_5 IS NOT NULL"), "ticker")
    ) == {"AAA"}


def test_stream_and_daily_run_ingest_price_files_into_raw_table(
    run, warehouse, data, capsys
):
    assert run("stream", "price_files", "@price_files") == run("merge") == 0
    assert_matches_sql(
        warehouse.read("raw.stock_prices"), loads_sql.INGEST_PRICES, data
    )
    input_args = (
        "--prices",
        "@price_files",
        "--macro",
        "@macro_payloads",
        "--companies",
        "@company_payloads",
    )
    assert (
        run("daily", *input_args, "--end", "2024-12-31T21:00")
        == run("publish", "--schema-prefix", "cli_")
        == 0
    )
    assert warehouse.table("raw.stock_prices").version_number() == 2
    assert "`cli_staging`.`stg_prices`" in capsys.readouterr().out


def test_standalone_load_stream_and_list_commands(
    run, result_of, warehouse, data, capsys
):
    assert run("load", "prices", "@price_files") == 0
    assert_matches_sql(
        warehouse.read("raw.stock_prices"), loads_sql.INGEST_PRICES, data
    )
    input_args = (
        "--prices",
        "@price_files",
        "--macro",
        "@macro_payloads",
        "--companies",
        "@company_payloads",
    )
    assert_matches_sql(
        result_of("rejects", *input_args), loads_sql.LANDING_REJECTS, data
    )
    assert run("stream", "load_quality", "@stock_prices_stage") == 0
    assert_matches_sql(
        warehouse.read("monitoring.load_quality"), streams_sql.STREAM_LOAD_QUALITY, data
    )
    assert (
        run("features", "refresh")
        == run("features", "append")
        == run("materialize")
        == run("tables")
        == 0
    )
    assert {"raw.stock_prices\t2", "online.price_features\t1"} < set(
        capsys.readouterr().out.splitlines()
    )


def test_exit_code_reflects_check_results(run, warehouse, data, tmp_path):
    assert run("check", "--suite", "raw", "--data-dir", data, "--keep-failures") == 1
    assert warehouse.read("failures.ticker_not_null").count() == 3

    (tmp_path / "venues.csv").write_text("venue,rank\nGREY,1\nHARBOUR,\n")
    (tmp_path / "own.toml").write_text(
        'checks = [{ relation = "seeds.venues", kind = "unique", arguments = { column = "venue" } }]'
    )
    assert run("seed", "venues", tmp_path / "venues.csv", "--type", "rank", "int") == 0
    assert_rows(warehouse.read("seeds.venues"), [("GREY", 1), ("HARBOUR", None)])
    assert run("check", "--suite", tmp_path / "own.toml", "--keep-failures") == 0


def test_user_errors_are_logged_without_traceback(run, caplog):
    assert run("load", "macro", "@entity_rows") == 1
    assert run("historical", "@entity_rows", "--features", "price_features:luck") == 1
    assert (
        run("materialize")
        == run("load", "macro", "@nothing")
        == run("compact", "../x")
        == 1
    )
    for message in (
        "lacks the declared columns",
        "no features ['luck']",
        "no table",
        "PATH_NOT_FOUND",
        "no name",
    ):
        assert message in caplog.text


@pytest.mark.parametrize(
    "command", [("load", "prices"), ("stream", "price_files")], ids=" ".join
)
def test_plain_csv_is_ingested_once_using_filename_and_mtime(
    run, warehouse, tmp_path, command
):
    csv_path = tmp_path / "downloads" / "2024-12-02" / "^A+B.C.csv"
    csv_path.parent.mkdir(parents=True)
    csv_path.write_text(make_price_body("2024-12-02,1,2,3,4,5"))
    os.utime(csv_path, (0, parse_timestamp("2024-12-02T18:00Z").timestamp()))
    assert (
        run(*command, tmp_path / "downloads", "--plain")
        == run(*command, tmp_path / "downloads", "--plain")
        == 0
    )
    staged_df = warehouse.read("stage.price_file_bars").select(
        "ticker", "close", "fetched_at"
    )
    assert_rows(staged_df, [("^A+B.C", 4.0, parse_timestamp("2024-12-02 18:00"))])
