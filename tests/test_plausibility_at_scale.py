"""Tests that scoring limits intermediate writes and is independent of how patients are partitioned."""

from labscreen.models.plausibility import score_plausibility
from labscreen.operators.skew import MIN_SLICE_ROWS_SETTING
from tests.support.compare import assert_rows, rows_of
from tests.support.sessions import create_isolated_session
from tests.support.writes import recorded_writes

N_ROWS = 2000


def measurements(spark):
    """Return synthetic results with repeated measurements and some null dates, panels and patient codes."""
    return spark.range(0, N_ROWS, 1, 1).selectExpr(
        "id AS row_id",
        "nullif(id % 50, 0) AS pat_code",
        "concat('T', pmod(hash(id), 4)) AS an_code",
        "if(pmod(hash(id), 4) > 0, 'blood', NULL) AS panel",
        "if(id % 41 > 0, make_timestamp_ntz(2025, 1, 1 + int(id % 13), 8, 0, 0), NULL) AS taken_at",
        "double(50 + id % 50 + pmod(hash(id, 1), 1000) / 100) AS val",
        "false AS is_qualitative",
    )


def test_unskewed_patients_are_materialized_once_and_scores_match_hot_key_path(spark):
    low_broadcast_session = create_isolated_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "2000"}
    )
    with recorded_writes() as writes:
        scored_rows = rows_of(score_plausibility(measurements(low_broadcast_session)))
    assert len(scored_rows) == N_ROWS
    assert (
        sum(spark.read.parquet(write.path).count() for write in writes) < 1.2 * N_ROWS
    )

    hot_key_session = create_isolated_session(spark, {MIN_SLICE_ROWS_SETTING: "8"})
    assert_rows(score_plausibility(measurements(hot_key_session)), scored_rows)
