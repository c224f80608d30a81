"""DuckDB SQL queries for the final output of streaming jobs that have no batch equivalent."""

from labscreen.plans.context_sql import BASE_CTES, VERDICT_COUNTS

_ON_TIME_CTES = f"""{BASE_CTES},
timely AS (SELECT * FROM decoded WHERE received_at BETWEEN taken_at AND taken_at + INTERVAL 7 DAY)
"""

FIRST_ARRIVALS = f"""{BASE_CTES}
SELECT row_id, pat_code, an_code, val, simpl, taken_at FROM staged
QUALIFY taken_at IS NULL OR row_number() OVER (
    PARTITION BY pat_code, an_code, val, simpl, taken_at ORDER BY received_at, row_id) = 1"""

DAILY_VERDICT_COUNTS = f"""{_ON_TIME_CTES}
SELECT taken_at::DATE AS sample_date, an_code, count(*) AS n_results, {VERDICT_COUNTS}
FROM timely GROUP BY ALL"""

VISIT_ALERTS = f"""{_ON_TIME_CTES},
pauses AS (
    SELECT *, taken_at > lag(taken_at) OVER w + INTERVAL 12 HOUR AS paused
    FROM timely WINDOW w AS (PARTITION BY pat_code ORDER BY taken_at)
),
visits AS (
    SELECT *, count(*) FILTER (paused) OVER (PARTITION BY pat_code ORDER BY taken_at) AS visit
    FROM pauses
)
SELECT pat_code, min(taken_at) AS started_at, max(taken_at) AS ended_at, count(*) AS n_results,
    count(DISTINCT an_code) FILTER (verdict IS NOT NULL) AS n_abnormal_tests
FROM visits GROUP BY pat_code, visit HAVING n_abnormal_tests >= 2"""
