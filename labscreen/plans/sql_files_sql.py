"""DuckDB SQL equivalents of the bundled SQL files."""

from labscreen.plans.context_sql import BASE_CTES, build_report_sql

PRIOR_LOAD_REPORT = f"""{BASE_CTES}
SELECT phone, patient_name, test_name, verdict FROM ({build_report_sql("prior_decoded")})"""

BOTH_LOADS_DECODED = f"""{BASE_CTES}
SELECT pat_code, an_code, test_name, val, simpl, verdict FROM decoded
UNION ALL
SELECT pat_code, an_code, test_name, val, simpl, verdict FROM prior_decoded"""
