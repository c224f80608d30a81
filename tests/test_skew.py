"""Tests that skew handling spreads hot keys across tasks and matches plain join and window results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nullif, spark_partition_id, struct, zeroifnull

from labscreen.operators.history import (
    running_max,
    running_min,
    total,
    with_running_aggregates,
)
from labscreen.operators.skew import draw, lookup_join, sparse_left_join
from labscreen.sources.scratch import materialize
from tests.support.compare import assert_rows, rows_of
from tests.support.sessions import (
    CLUSTER_LIKE_CONF,
    MANY_PARTITIONS_CONF,
    physical_plan,
    create_isolated_session,
)

N_ROWS = 12_000


@pytest.fixture
def wide(spark):
    return create_isolated_session(spark, CLUSTER_LIKE_CONF | MANY_PARTITIONS_CONF)


def make_skewed_df(spark, hot_key="0", time="hash(id)"):
    """Return a DataFrame in which half of the rows share one key."""
    key_expr = f"CAST(if(id % 2 = 0, {hot_key}, id % 997) AS long) AS key"
    return spark.range(0, N_ROWS, 1, 24).selectExpr(
        "id", key_expr, f"CAST({time} AS long) AS time"
    )


def max_partition_rows(df) -> int:
    """Return the row count of the largest partition in the final stage."""
    sizes_df = (
        materialize(df.withColumn("task", spark_partition_id())).groupBy("task").count()
    )
    return sizes_df.agg(F.max("count")).first()[0]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(cluster, how):
    df = make_skewed_df(cluster)
    lookup_df = cluster.range(0, 900, 3).selectExpr("id AS key", "-id AS extra")
    joined_df = lookup_join(df, lookup_df, "key", how)
    assert "_salt" in physical_plan(joined_df)
    assert_rows(joined_df, rows_of(df.join(lookup_df, "key", how)))


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_join_spreads_hot_key_across_partitions(wide, hot_key):
    lookup_df = wide.range(997).selectExpr("id AS key", "-id AS extra")
    assert (
        max_partition_rows(
            lookup_join(make_skewed_df(wide, hot_key), lookup_df, "key", "left")
        )
        < N_ROWS / 8
    )


def test_lookup_is_broadcast_only_below_size_threshold(spark):
    def is_broadcast(lookup_df):
        return "BroadcastHashJoin" in physical_plan(
            lookup_join(spark.range(10**6), lookup_df, "id")
        )

    spark = create_isolated_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}
    )
    assert is_broadcast(spark.range(100))
    assert not is_broadcast(spark.range(200))


def test_sample_size_is_bounded_regardless_of_row_count(cluster):
    assert all(
        64 < len(draw(cluster.range(size), ["id"])) <= 256 for size in (10**3, 10**6)
    )


@pytest.mark.parametrize(
    ("time", "ties"),
    [
        ("hash(id)", False),
        ("7", False),
        ("id % 500", True),
        ("if(id % 3 = 0, id, 6000)", True),
    ],
)
def test_running_aggregates_split_hot_key_and_match_plain_window(wide, time, ties):
    df = make_skewed_df(wide, time=time)
    value_col = nullif(F.hash("id") % 10, lit(3))
    order_cols = ["time"] if ties else ["time", "id"]
    aggregates = {
        "sum": total(value_col),
        "max": running_max(struct("time", "id")),
        "min": running_min(value_col),
    }
    actual_df = with_running_aggregates(df, ["key"], order_cols, aggregates, ties=ties)

    window = Window.partitionBy("key").orderBy(*order_cols)
    preceding_window = (window.rangeBetween if ties else window.rowsBetween)(
        Window.unboundedPreceding, -1
    )
    expected_df = df.select(
        "id",
        zeroifnull(F.sum(value_col).over(preceding_window)),
        F.max(struct("time", "id")).over(preceding_window)["id"],
        F.min(value_col).over(preceding_window),
    )
    assert_rows(
        actual_df.selectExpr("id", "sum", "max.id AS last", "min"),
        expected_df.collect(),
    )
    assert max_partition_rows(actual_df) < N_ROWS / 5


def test_plan_stays_small_with_thousands_of_split_points(spark):
    session = create_isolated_session(
        spark, CLUSTER_LIKE_CONF | {"spark.sql.shuffle.partitions": "2000"}
    )
    df = session.range(50_000).withColumn("key", lit(0))
    actual_df = with_running_aggregates(
        df, ["key"], ["id"], {"n_before": total(lit(1))}
    )
    assert len(physical_plan(actual_df)) < 50_000
    assert actual_df.filter("n_before = id").count() == 50_000


@pytest.mark.parametrize("sieve_words", [1, 1 << 19])
def test_sparse_join_is_exact_and_avoids_shuffling_unmatched_rows(
    wide, monkeypatch, sieve_words
):
    monkeypatch.setattr("labscreen.operators.skew._SIEVE_WORDS", sieve_words)
    df = wide.range(-500, 500, 1, 1).selectExpr("nullif(id, 7) AS key", "id")
    lookup_df = wide.range(-600, 600, 10).selectExpr(
        "nullif(id, 0) AS key", "-id AS found"
    )
    joined_df = sparse_left_join(df, lookup_df, "key")
    assert_rows(joined_df, rows_of(df.join(lookup_df, "key", "left")))
    assert (max_partition_rows(joined_df) >= 890) == (sieve_words > 1)
