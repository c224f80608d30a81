"""DuckDB SQL queries for time-series analysis of results and reference ranges."""

from labscreen.plans.context_sql import BASE_CTES, verdict

_SERIES_WINDOW = "PARTITION BY pat_code, an_code ORDER BY taken_at, row_id"

VERDICTS_AS_OF = f"""{BASE_CTES},
revised AS (
    SELECT d.*, r.revision_id,
        if(r.revision_id IS NULL, d.min_value, r.min_value) AS lowest,
        if(r.revision_id IS NULL, d.max_value, r.max_value) AS highest
    FROM decoded AS d LEFT JOIN norm_revisions AS r
        ON r.an_code = d.an_code AND r.valid_from <= coalesce(d.taken_at, d.received_at)
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY valid_from DESC, revision_id DESC) = 1
)
SELECT row_id, pat_code, an_code, val, revision_id, lowest AS min_value, highest AS max_value,
    {verdict("lowest", "highest")} AS verdict
FROM revised"""

NORM_CHANGE_IMPACT = f"""{BASE_CTES},
newest AS (
    SELECT an_code, min_value AS lowest, max_value AS highest
    FROM norm_revisions WHERE valid_from IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY an_code ORDER BY valid_from DESC, revision_id DESC) = 1
)
SELECT an_code, coalesce(verdict, 'none') AS old_verdict,
    coalesce({verdict("lowest", "highest")}, 'none') AS new_verdict,
    count(*) AS n_rows, count(DISTINCT pat_code) AS n_patients
FROM decoded JOIN newest USING (an_code) WHERE old_verdict <> new_verdict GROUP BY ALL"""

FLAGGED_WITHIN_30_DAYS = f"""{BASE_CTES},
dated AS (SELECT DISTINCT pat_code, an_code, taken_at FROM abnormal WHERE taken_at IS NOT NULL),
counts AS (
    SELECT a.pat_code, a.taken_at, count(DISTINCT b.an_code) AS n_tests
    FROM dated AS a JOIN dated AS b ON b.pat_code = a.pat_code
        AND b.taken_at BETWEEN a.taken_at - INTERVAL 30 DAY AND a.taken_at
    GROUP BY ALL
)
SELECT pat_code, min(taken_at) AS first_flagged_at, max(taken_at) AS last_flagged_at,
    max(n_tests) AS max_tests
FROM counts WHERE n_tests >= 2 GROUP BY pat_code"""

RESULT_DELTAS = f"""{BASE_CTES}
SELECT row_id, pat_code, an_code, lag(row_id) OVER w AS previous_row_id,
    val - lag(val) OVER w AS delta,
    (epoch_us(taken_at) - epoch_us(lag(taken_at) OVER w)) / 86400e6 AS days_between,
    CASE WHEN isfinite(min_value) AND isfinite(max_value) AND min_value <= max_value
        THEN abs(delta) > max_value - min_value END AS is_jump
FROM measurements WHERE taken_at IS NOT NULL
WINDOW w AS ({_SERIES_WINDOW})
QUALIFY previous_row_id IS NOT NULL"""

ABNORMAL_EPISODES = f"""{BASE_CTES},
turns AS (
    SELECT *, verdict IS DISTINCT FROM lag(verdict) OVER ({_SERIES_WINDOW}) AS turned,
        lead(taken_at) OVER ({_SERIES_WINDOW}) AS next_at
    FROM filled WHERE taken_at IS NOT NULL
),
runs AS (SELECT *, count(*) FILTER (turned) OVER ({_SERIES_WINDOW}) AS run FROM turns)
SELECT first(row_id ORDER BY taken_at, row_id) AS first_row_id, pat_code, an_code, verdict,
    min(taken_at) AS started_at, max(taken_at) AS last_seen_at,
    last(next_at ORDER BY taken_at, row_id) AS ended_at, count(*) AS n_results
FROM runs WHERE verdict IS NOT NULL GROUP BY pat_code, an_code, verdict, run"""

MISSED_RETESTS = f"""{BASE_CTES}
SELECT a.row_id, a.pat_code, a.an_code, a.verdict, a.taken_at, min(b.taken_at) AS next_taken_at
FROM abnormal AS a LEFT JOIN filled AS b
    ON b.pat_code = a.pat_code AND b.an_code = a.an_code AND b.taken_at > a.taken_at
WHERE a.taken_at + INTERVAL 30 DAY <= (SELECT max(received_at) FROM raw_results)
GROUP BY ALL HAVING next_taken_at IS NULL OR next_taken_at > a.taken_at + INTERVAL 30 DAY"""
