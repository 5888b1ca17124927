"""Tests for the deduplication, pivot, union, projection, series generation and lookup operators."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from barloom.operators import dedupe, generate, lookup, projection, reshape, union
from barloom.queries.loads_sql import DATED_OBSERVATIONS
from barloom.queries.shapes import pivot_all_series, top_column_values
from tests.compare import assert_rows, connect, get_physical_plan, values
from tests.samples import NAN, parse_timestamp, day


def test_max_row_per_key_ranks_null_lowest_and_nan_highest(frame):
    rows = [
        ("a", 1.0, "x"),
        ("a", NAN, None),
        ("b", None, "x"),
        ("b", -1.0, "y"),
        *[(None, None, "z")] * 2,
    ]
    deduped_df = dedupe.max_row_per_key(
        frame("key string, rank double, rest string", rows), ["key"], ["rank"]
    )
    assert_rows(deduped_df, [("a", NAN, None), ("b", -1.0, "y"), (None, None, "z")])


def test_top_n_per_key(frame):
    df = frame("key int, n int", [(1, 1), (1, 2), (1, 3), (2, 1)])
    assert_rows(
        dedupe.top_n_per_key(df, ["key"], [F.desc("n")], 2), [(1, 3), (1, 2), (2, 1)]
    )


@pytest.fixture
def listings(frame):
    rows = [
        ("A", "St. John's", 1),
        ("A", "St. John's", 1),
        ("A", "Grey", 5),
        ("B", "Grey", 2),
        ("B", None, 9),
    ]
    return frame("ticker string, venue string, n int", rows)


def test_pivot_defaults_to_zero_filled_counts(listings):
    wide_df = listings.groupBy("ticker").agg(
        *reshape.pivot_columns("venue", ["St. John's", "Grey"])
    )
    assert wide_df.columns == ["ticker", "st_johns", "grey"]
    assert_rows(wide_df, [("A", 2, 1), ("B", 0, 1)])


def test_pivot_accepts_custom_comparison_and_aggregate(listings):
    columns = reshape.pivot_columns(
        "venue",
        ["%john%", "G%"],
        compare=lambda venue, pattern: venue.ilike(pattern),
        aggregate=F.count_distinct,
        then="n",
        otherwise=None,
        prefix="<",
        suffix=">",
        slugify=False,
    )
    assert listings.agg(*columns).first().asDict() == {"<%john%>": 1, "<G%>": 2}


def test_unique_slugs_resolves_name_collisions():
    assert reshape.unique_slugs(["A b", "a-B", "Date", "é"], taken=["date"]) == [
        "a_b",
        "a_b_2",
        "date_2",
        "_",
    ]


def test_pivot_max_infers_pivot_values(listings):
    wide_df = reshape.pivot_max(listings, ["ticker"], "venue", "n")
    assert wide_df.columns == ["ticker", "grey", "st_johns"]
    assert_rows(wide_df, [("A", 5, 1), ("B", 2, None)])


def test_high_cardinality_pivot_shuffles_in_long_format(spark):
    df = spark.range(3000).selectExpr(
        "id % 2 AS key", "format_string('s%04d', id) AS label", "id AS value"
    )
    wide_df = reshape.pivot_max(df, ["key"], "label", "value")
    assert (
        "pivotfirst" not in get_physical_plan(wide_df)
        and wide_df.columns[-1] == "s2999"
    )
    assert_rows(
        wide_df,
        [(key, *(n if n % 2 == key else None for n in range(3000))) for key in (0, 1)],
    )
    assert len(lookup.column_values(spark.range(100_001), "id")) == 100_001


def test_pivot_all_series_returns_latest_values_per_series(spark, data_dir):
    latest_values_sql = f"""
        SELECT date, series_id, last(value ORDER BY fetched_at, payload_id, position)
        FROM ({DATED_OBSERVATIONS}) WHERE value IS NOT NULL GROUP BY 1, 2"""
    with connect(data_dir) as connection:
        expected = [
            (date, *reshape.unique_slugs([name]), x)
            for date, name, x in connection.sql(latest_values_sql).fetchall()
        ]
    wide_rows = [row.asDict() for row in pivot_all_series(spark, data_dir).collect()]
    cells = [
        (row["date"], name, x)
        for row in wide_rows
        for name, x in row.items()
        if isinstance(x, float)
    ]
    assert_rows(cells, expected)
    assert len(wide_rows) == len({date for date, _, _ in expected})


def test_unpivot_keeps_nulls_and_ignores_column_case(frame):
    df = frame("id int, skip int, flag boolean, `a.b` int", [(1, 0, True, None)])
    long_df = reshape.unpivot(df, keep=["ID"], remove=["Skip"])
    assert long_df.columns == ["id", "field_name", "value"]
    assert_rows(long_df, [(1, "flag", "true"), (1, "a.b", None)])
    with pytest.raises(ValueError, match="no column"):
        reshape.unpivot(df, keep=df.columns)


def test_unpivot_and_pivot_round_trip(frame):
    wide_df = frame(
        "id int, a double, b double",
        [(1, 1.5, None), (2, NAN, -1.0), (None, None, None)],
    )
    long_df = reshape.unpivot(wide_df, keep=["id"], cast_to="double")
    assert_rows(reshape.pivot_max(long_df, ["id"], "field_name", "value"), wide_df)


def test_union_aligns_columns_by_name_and_casts_to_first_type(frame):
    first_df = frame("id int, day string", [(1, "x")])
    second_df = frame(
        "DAY date, extra int, id int", [(day("2024-01-02"), 7, 2), (None, 7, 3)]
    )
    union_df = union.union_relations(
        {"a": first_df, "b": second_df}, types={"EXTRA": "double"}, where="id < 3"
    )
    assert union_df.dtypes == [
        ("source_relation", "string"),
        ("id", "int"),
        ("day", "string"),
        ("extra", "double"),
    ]
    assert_rows(union_df, [("a", 1, "x", None), ("b", 2, "2024-01-02", 7.0)])
    assert union.union_relations(
        {"a": first_df}, include=["ID"], source_column=None
    ).columns == ["id"]
    with pytest.raises(ValueError, match="not both"):
        union.union_relations({"a": first_df}, include=["id"], exclude=["day"])


def test_symmetric_difference_ignores_duplicates_by_default(frame):
    a = frame("x double", [(NAN,), (None,), (1.0,), (1.0,)])
    b = frame("x double", [(NAN,), (None,), (1.0,), (2.0,)])
    assert_rows(union.symmetric_difference(a, b), [("b_minus_a", 2.0)])
    assert_rows(
        union.symmetric_difference(a, b, count_repeats=True),
        [("a_minus_b", 1.0), ("b_minus_a", 2.0)],
    )


def test_star_renames_columns_and_allows_empty_selection(listings):
    columns = projection.star(
        listings, ["VENUE", "unknown"], alias="t", prefix="a_", suffix="_z"
    )
    assert listings.alias("t").select(*columns).columns == ["a_ticker_z", "a_n_z"]
    assert projection.star(listings, listings.columns) == []


def test_nullify_empty_replaces_only_empty_strings(frame):
    assert_rows(
        projection.nullify_empty(frame("a string, b string, c int", [("", " ", 0)])),
        [(None, " ", 0)],
    )


def test_group_by_column_position(listings):
    assert_rows(projection.group_by_first(listings, 1).sum("n"), [("A", 7), ("B", 11)])
    with pytest.raises(ValueError, match="4 of 3"):
        projection.group_by_first(listings, 4)


def test_generate_series_starts_at_one(spark):
    assert values(generate.generate_series(spark, 3), "generated_number") == [1, 2, 3]
    with pytest.raises(ValueError, match="at least 1"):
        generate.generate_series(spark, 0)


def test_date_spine_excludes_end_and_ignores_dst(spark):
    months_df = generate.date_spine(
        spark, "month", day("2024-01-31"), day("2024-04-01")
    )
    assert values(months_df, "date_month") == [
        day("2024-01-31"),
        day("2024-02-29"),
        day("2024-03-31"),
    ]
    hours_df = generate.date_spine(spark, "hour", day("2024-03-10"), day("2024-03-11"))
    assert values(hours_df, "date_hour") == [
        parse_timestamp(f"2024-03-10 {hour:02}:00") for hour in range(24)
    ]
    with pytest.raises(ValueError, match="no day boundary"):
        generate.date_spine(spark, "day", day("2024-01-01"), day("2024-01-01"))


def test_column_values_are_ranked_with_null_last_among_ties(listings):
    assert lookup.column_values(listings, "venue") == ["Grey", "St. John's", None]
    assert lookup.column_values(listings, "venue", where="ticker = 'B'") == [
        "Grey",
        None,
    ]
    assert lookup.column_values(
        listings, "venue", score=F.sum("n"), ascending=True, top=1
    ) == ["St. John's"]
    assert_rows(lookup.top_values(listings, "ticker", 5), [(1, "A", 3), (2, "B", 2)])


def test_missing_table_returns_default_or_raises(spark, listings):
    listings.createOrReplaceTempView("some_listings")
    assert lookup.table_values(spark, "some_listings", "ticker", default=["Z"]) == [
        "A",
        "B",
    ]
    assert lookup.table_values(spark, "not_built_yet", "ticker", default=["Z"]) == ["Z"]
    with pytest.raises(LookupError, match="not_built_yet"):
        lookup.table_values(spark, "not_built_yet", "ticker")


def test_collect_bounded_raises_instead_of_truncating(listings):
    with pytest.raises(ValueError, match="more than 4 rows"):
        lookup.collect_bounded(listings, max_rows=4)


def test_single_value_returns_scalar_subquery_with_default(spark, listings):
    max_df = listings.agg(F.max("n"))
    empty_df = listings.select("n").filter("n > 99")
    assert spark.range(1).select(
        lookup.single_value(max_df, -1), lookup.single_value(empty_df, -1)
    ).first() == (9, -1)


def test_results_by_column_preserves_row_order(listings):
    assert lookup.results_by_column(listings.filter("n > 2").drop("venue")) == {
        "ticker": ("A", "B"),
        "n": (5, 9),
    }


def test_value_sets_lists_every_column_even_for_empty_input(listings):
    assert_rows(
        lookup.value_sets(listings, ["venue"]),
        [("venue", ["Grey", "St. John's"], 2, True)],
    )
    assert_rows(
        lookup.value_sets(listings.limit(0), ["venue"]), [("venue", [], 0, False)]
    )


def test_top_column_values_returns_default_or_raises_for_missing_path(spark, tmp_path):
    assert_rows(top_column_values(spark, str(tmp_path), default=["Z"]), [(1, "Z", 0)])
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        top_column_values(spark, str(tmp_path))
