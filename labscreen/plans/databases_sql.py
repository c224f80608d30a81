"""DuckDB reference queries for the tables written by the database jobs."""

from labscreen.plans.context_sql import BASE_CTES

_STORED_VAL = """CASE WHEN isinf(val) THEN sign(val) * 1.7976931348623157e308
    WHEN NOT isnan(val) THEN val END AS val"""

NON_BLANK_PRIOR_RESULTS = f"""
SELECT * FROM (SELECT pat_code, an_code, {_STORED_VAL}, simpl FROM prior_staged)
WHERE val IS NOT NULL OR simpl IS NOT NULL"""

STORED_RESULTS = (
    f"{BASE_CTES} SELECT row_id, pat_code, an_code, {_STORED_VAL}, simpl FROM staged"
)
