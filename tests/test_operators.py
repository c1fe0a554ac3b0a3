"""Operators on small hand-built frames, including NULLs, ties and repeated rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablecraft.operators import (
    count_copies,
    drop_placeholders,
    enrich_with_lookup,
    exclude_value,
    filter_date_range,
    full_outer_join,
    sanitize_column_names,
    union_by_name,
)


def test_drop_placeholders_keeps_spaces(spark):
    df = spark.createDataFrame([(None,), ("",), ("0",), (" ",), (" 0",), ("X",)], "a string")
    kept = sorted(r.a for r in drop_placeholders(df, "a").collect())
    assert kept == [" ", " 0", "X"]


def test_filter_date_range_includes_both_ends(spark):
    days = [dt.date(2021, 11, 30), dt.date(2021, 12, 1), dt.date(2022, 1, 31), dt.date(2022, 2, 1), None]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    kept = sorted(r.d for r in filter_date_range(df, "d", "2021-12-01", "2022-01-31").collect())
    assert kept == [dt.date(2021, 12, 1), dt.date(2022, 1, 31)]


def test_exclude_value_drops_nulls_too(spark):
    df = spark.createDataFrame([("TX",), ("CA",), (None,), ("tx",)], "s string")
    assert sorted(r.s for r in exclude_value(df, ["s"], "TX").collect()) == ["CA", "tx"]


def test_count_copies_treats_null_as_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, "x"), (None, None)], "a int, b string")
    got = {(r.a, r.b): r.copies for r in count_copies(df).collect()}
    assert got == {(1, None): 2, (1, "x"): 1, (None, None): 1}
    assert sum(got.values()) == df.count()


def test_union_by_name_matches_names_and_rejects_missing(spark):
    a = spark.createDataFrame([(1, "x")], "n int, s string")
    b = spark.createDataFrame([("y", 2), ("y", 2)], "s string, n int")
    assert sorted(tuple(r) for r in union_by_name(a, b).collect()) == [(1, "x"), (2, "y"), (2, "y")]
    with pytest.raises(ValueError):
        union_by_name(a, b.drop("s"))


def test_sanitize_column_names(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`a.b` int, `C d-e` int, `x_y` int")
    assert sanitize_column_names(df).columns == ["a_b", "C_d-e", "x_y"]
    clash = spark.createDataFrame([(1, 2)], "`a.b` int, `a b` int")
    with pytest.raises(ValueError, match="a.b"):
        sanitize_column_names(clash)


def _states(spark):
    # A made-up register and listings, with a NULL, an unknown and a lower-case code.
    return spark.createDataFrame([("TX", "Texas"), ("CA", "California"), ("NV", "Nevada")], "code string, name string")


def _listings(spark):
    return spark.createDataFrame(
        [(1, "TX"), (2, "CA"), (3, None), (4, "ZZ"), (5, "tx"), (6, "CA")], "id int, state string"
    )


def test_outer_join_keeps_unmatched_on_both_sides(spark):
    joined = full_outer_join(_listings(spark), _states(spark), "state", "code")
    got = sorted(((r.id, r.code) for r in joined.collect()), key=str)
    assert got == sorted([(1, "TX"), (2, "CA"), (3, None), (4, None), (5, None), (6, "CA"), (None, "NV")], key=str)


def test_lookup_join_drops_unmatched_and_then_exclusion_matches_outer_form(spark):
    inner = enrich_with_lookup(_listings(spark), _states(spark), "state", "code", ["name"])
    assert sorted(r.id for r in inner.collect()) == [1, 2, 6]
    outer = full_outer_join(_listings(spark), _states(spark), "state", "code")
    via_outer = exclude_value(exclude_value(outer, ["state"], "TX"), ["code"], "TX")
    via_inner = exclude_value(inner, ["state"], "TX")
    assert sorted(r.id for r in via_outer.collect()) == sorted(r.id for r in via_inner.collect()) == [2, 6]


def test_joins_broadcast_only_small_registers_and_run_no_job_when_built(spark, capsys):
    facts = spark.range(1000).select(F.col("id"), (F.col("id") % 3).alias("k"))
    register = spark.range(2).select(F.col("id").alias("code"), F.lit("name").alias("label"))
    group = "building-a-join"
    spark.sparkContext.setJobGroup(group, group)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        for limit, broadcast in ((threshold, True), ("-1", False)):
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
            inner = enrich_with_lookup(facts, register, "k", "code", ["label"])
            outer = full_outer_join(facts, register.union(spark.range(7, 8).selectExpr("id", "'x'")), "k", "code")
            inner.explain()
            assert ("BroadcastHashJoin" in capsys.readouterr().out) == broadcast
            assert list(spark.sparkContext.statusTracker().getJobIdsForGroup(group)) == []
            spark.sparkContext.setJobGroup("run", "run")
            assert inner.count() == 667 and outer.count() == 1001
            spark.sparkContext.setJobGroup(group, group)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        spark.sparkContext.setJobGroup("", "")


def test_cast_columns_is_lenient_in_both_modes(spark):
    from tablecraft.operators import cast_columns

    df = spark.createDataFrame([("12.7", "x", "1.5"), ("n/a", "y", "junk"), (None, "z", " 2 ")], "a string, b string, c string")
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        got = cast_columns(df, {"a": "int", "c": "float"})
        assert got.columns == ["a", "b", "c"]
        assert [tuple(r) for r in got.collect()] == [(12, "x", 1.5), (None, "y", None), (None, "z", 2.0)]
    spark.conf.set("spark.sql.ansi.enabled", "true")


def test_curation_stacks_extracts_by_name(spark):
    from tablecraft.plans.aviation import RAW_MOVEMENT_COLUMNS, curate_movements

    # Made-up report lines in two column orders.
    line = dict(zip(RAW_MOVEMENT_COLUMNS, ["r", "2022-01-01 00:00:00", "5/1/2022", "10:00", "Regular", "Domestico", "Despegue", "AEP", "COR", "X", "A1", "7", "D"]))
    first = spark.createDataFrame([tuple(line.values())], ", ".join(f"{c} string" for c in line))
    second = first.select(*reversed(first.columns))
    rows = curate_movements(first, second).collect()
    assert len(rows) == 2 and all(r.passengers == 7 and r.airport == "AEP" for r in rows)


def test_small_projection_operators(spark):
    from tablecraft.operators import (
        drop_columns,
        drop_null_rows,
        fill_nulls,
        rename_columns,
        route_by_case,
        select_columns,
    )

    df = spark.createDataFrame([("a", None, 1.5), (None, 2, None)], "s string, n int, f float")
    assert drop_columns(df, ["n", "missing"]).columns == ["s", "f"]
    assert rename_columns(df, {"s": "text", "missing": "x"}).columns == ["text", "n", "f"]
    assert select_columns(df, ["f", "s"]).columns == ["f", "s"]
    filled = fill_nulls(df, {"s": "0", "n": 0, "f": 0.0}).collect()
    assert sorted(tuple(r) for r in filled) == [("0", 2, 0.0), ("a", 0, 1.5)]
    assert drop_null_rows(df, ["s"]).count() == 1
    routed = route_by_case(
        spark.createDataFrame([("T", "x", "y"), ("L", "x", "y"), (None, "x", "y")], "k string, a string, b string"),
        "k",
        {"T": {"t_a": "a"}, "L": {"l_b": "b"}},
        keep=["k"],
    )
    assert sorted((tuple(r) for r in routed.collect()), key=str) == sorted(
        [("T", "x", None), ("L", None, "y"), (None, None, None)], key=str
    )


def test_small_aggregate_operators(spark):
    from tablecraft.operators import (
        avg_by,
        count_by,
        count_rows,
        distinct_values,
        filter_numeric_range,
        sum_by,
        sum_column,
    )

    df = spark.createDataFrame([("a", 1), ("a", None), (None, 3), ("b", 5), ("b", 5)], "k string, v int")
    assert count_rows(df).collect()[0].rows == 5
    assert count_rows(df.where("false")).collect()[0].rows == 0
    assert sum_column(df, "v").collect()[0].v == 14
    assert sum_column(df.where("false"), "v").collect()[0].v is None
    assert {r.k: r.rows for r in count_by(df, ["k"]).collect()} == {"a": 2, None: 1, "b": 2}
    assert {r.k: r.v for r in sum_by(df, ["k"], "v").collect()} == {"a": 1, None: 3, "b": 10}
    assert {r.k: r.v for r in avg_by(df, ["k"], "v").collect()} == {"a": 1.0, None: 3.0, "b": 5.0}
    assert sorted(distinct_values(df, ["k"]).collect(), key=str) == sorted([("a",), (None,), ("b",)], key=str)
    assert sorted(r.v for r in filter_numeric_range(df, "v", 2, 4).collect()) == [3]
    assert sorted(r.v for r in filter_numeric_range(df, "v", low=4).collect()) == [5, 5]


def test_copies_are_gathered_before_they_are_counted(spark, capsys):
    rows = spark.range(100).select((F.col("id") % 60).alias("a"))
    counted = count_copies(rows)
    assert sorted(tuple(r) for r in counted.collect()) == [(i, 2 if i < 40 else 1) for i in range(60)]
    capsys.readouterr()
    count_copies(rows).explain()
    # The plan is printed from the result down to its input.
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and plan.rindex("HashAggregate") < plan.index("Exchange")
