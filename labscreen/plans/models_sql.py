"""DuckDB reference queries for the models. These define row coverage only, not predictions."""

from labscreen.plans.context_sql import BASE_CTES

LATER_RETESTS = f"""{BASE_CTES}
SELECT a.row_id, a.pat_code, a.an_code,
    last(b.verdict IS NOT NULL ORDER BY b.taken_at, b.row_id) AS previous_abnormal,
    a.verdict IS NOT NULL AS is_abnormal
FROM filled AS a JOIN filled AS b
    ON b.pat_code = a.pat_code AND b.an_code = a.an_code AND b.taken_at < a.taken_at
WHERE a.taken_at >= '2025-10-01' GROUP BY ALL"""

PANELS_OF_FLAGGED = f"""{BASE_CTES}
SELECT pat_code, dense_rank() OVER (ORDER BY panel NULLS LAST) AS panel
FROM abnormal QUALIFY count(*) OVER (PARTITION BY pat_code) >= 2"""

VALUES_PER_NUMERIC_TEST = f"""{BASE_CTES}
SELECT an_code, count(val) AS n_values
FROM test_catalog LEFT JOIN measurements USING (an_code)
WHERE NOT test_catalog.is_qualitative GROUP BY an_code"""

MEASURED_ROWS = f"{BASE_CTES} SELECT row_id, pat_code, an_code, val FROM measurements"
