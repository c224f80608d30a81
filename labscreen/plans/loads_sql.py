"""DuckDB reference queries for the tables written by the load jobs."""

from labscreen.plans.context_sql import (
    CORRECTION_CTES,
    BASE_CTES,
    decoded,
    build_report_sql,
)

STAGED_RESULTS = f"{BASE_CTES} SELECT row_id, pat_code, an_code, val, simpl FROM staged"

TYPED_RESULTS = f"{BASE_CTES} SELECT pat_code, an_code, val, simpl FROM staged"

DECODED_RESULTS = f"""{BASE_CTES}
SELECT row_id, pat_code, an_code, test_name, val, simpl, verdict FROM decoded"""

STRICT_LOADS = f"""{BASE_CTES},
spoilt AS (SELECT source_file FROM checked WHERE rejected)
SELECT 1 AS load_no, false AS loaded, pat_code, an_code, val, simpl
FROM prior_staged WHERE EXISTS (FROM spoilt)
UNION ALL
SELECT 1, true, pat_code, an_code, val, simpl FROM staged WHERE NOT EXISTS (FROM spoilt)
UNION ALL
SELECT 2, true, pat_code, an_code, val, simpl FROM staged WHERE source_file NOT IN (FROM spoilt)"""

LOAD_COUNTS = f"""{BASE_CTES},
sizes (target, earlier, later) AS (
    SELECT 'staged', (SELECT count(*) FROM prior_staged), (SELECT count(*) FROM staged)
    UNION ALL
    SELECT 'decoded', (SELECT count(*) FROM prior_decoded), (SELECT count(*) FROM decoded)
)
SELECT 1 AS run_no, target, earlier AS deleted, later AS inserted FROM sizes
UNION ALL
SELECT 2, target, later, later FROM sizes"""

FIRST_ROWS = f"""{BASE_CTES}
SELECT (row_number() OVER (ORDER BY source_file, sheet_row, row_id))::INT AS row_no,
    row_id, source_file, sheet_row, pat_code, an_code, val, simpl
FROM staged QUALIFY row_no <= 5"""

STAGED_BY_LOAD = f"""{BASE_CTES},
arrivals AS (SELECT source_file, min(received_at) AS arrived_at FROM raw_results GROUP BY ALL)
SELECT row_id, pat_code, an_code, val, simpl, source_file,
    CASE WHEN arrived_at < '2025-05-01' THEN 1 WHEN arrived_at < '2025-09-01' THEN 2 ELSE 3 END
        AS load_no
FROM staged JOIN arrivals USING (source_file)"""

CORRECTED_RESULTS = f"{CORRECTION_CTES} SELECT * FROM corrected"

RESULT_PERIODS = f"""{CORRECTION_CTES},
versions AS (
    SELECT row_id, NULL::BIGINT AS correction_id, false AS withdrawn,
        pat_code, an_code, val, simpl, received_at AS known_at
    FROM staged
    UNION
    SELECT row_id, correction_id, false, pat_code, an_code, val, simpl, issued_at
    FROM valid WHERE change_kind = 'set'
    UNION
    SELECT row_id, correction_id, true, NULL, NULL, NULL, NULL, issued_at
    FROM valid WHERE change_kind = 'withdraw'
),
started AS (
    SELECT row_id, (row_number() OVER so_far)::INT AS version_no, * EXCLUDE (row_id, known_at),
        max(known_at) OVER so_far AS valid_from
    FROM versions
    WINDOW so_far AS (PARTITION BY row_id ORDER BY correction_id NOTNULL, known_at, correction_id)
)
SELECT *, lead(valid_from) OVER (PARTITION BY row_id ORDER BY version_no) AS valid_to
FROM started"""


def _build_report_before_sql(run_no: int, cutoff: str) -> str:
    snapshot_sql = f"""(
        WITH seen AS (
            SELECT * FROM valid WHERE issued_at < '{cutoff}' QUALIFY row_number() OVER (
                PARTITION BY row_id ORDER BY issued_at DESC, correction_id DESC) = 1
        )
        SELECT row_id, pat_code, an_code, val, simpl FROM staged
        WHERE received_at < '{cutoff}' AND row_id NOT IN (SELECT row_id FROM seen)
        UNION ALL
        SELECT row_id, pat_code, an_code, val, simpl FROM seen WHERE change_kind = 'set')"""
    return f"""SELECT {run_no} AS run_no, row_id, pat_code, phone, patient_name, test_name, verdict
        FROM ({build_report_sql(f"({decoded(snapshot_sql)})")})"""


REPORT_AFTER_EACH_RUN = f"""{CORRECTION_CTES}
{_build_report_before_sql(1, "2025-11-01")}
UNION ALL {_build_report_before_sql(2, "2025-12-01")}
UNION ALL {_build_report_before_sql(3, "infinity")}"""

MONTH_SUMMARY = f"""{BASE_CTES}
SELECT coalesce(strftime(taken_at, '%Y-%m'), 'undated') AS sample_month,
    count(*) AS n_rows, count(verdict) AS n_abnormal, count(DISTINCT pat_code) AS n_patients,
    max(if(received_at < '2025-10-01', 1, 2)) AS last_load
FROM decoded GROUP BY ALL"""
