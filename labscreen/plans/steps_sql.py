"""DuckDB SQL queries for the individual cleaning and screening steps."""

from labscreen.plans.context_sql import BASE_CTES

_NEGATIVE_TOKENS = "'Отриц.', 'Отр', '-'"
_POSITIVE_TOKENS = "'Положительно', 'Положит.', '+'"
_DECODED_COLUMNS = "row_id, pat_code, an_code, test_name, val, simpl, verdict"

CELLS_WITH_SOURCE_HEADERS = """
SELECT row_id, pat_code AS "Код пациента", an_code AS "Анализ", val AS "Значение"
FROM raw_results"""

CELLS_WITH_NULL_FLAG = """
SELECT row_id, pat_code, an_code, val, NULL::VARCHAR AS simpl FROM raw_results"""

TOKEN_MATCHES = f"""
SELECT row_id, val AS cell, (val IN ({_NEGATIVE_TOKENS})) IS TRUE AS is_negative,
    (val IN ({_POSITIVE_TOKENS})) IS TRUE AS is_positive
FROM raw_results"""

QUALITATIVE_FLAGS = f"{BASE_CTES} SELECT row_id, val_cell AS cell, simpl FROM checked"

MASKED_VALUES = f"""
SELECT row_id, val AS cell, if(val IN ({_NEGATIVE_TOKENS}, {_POSITIVE_TOKENS}), NULL, val) AS val
FROM raw_results"""

MEASUREMENTS = f"{BASE_CTES} SELECT row_id, val_cell AS cell, val FROM checked"

PATIENT_CODES = f"{BASE_CTES} SELECT row_id, code_cell AS cell, pat_code FROM checked"

PRIOR_LOAD_WITHOUT_NAN = """
SELECT pat_code, an_code, if(isnan(val), NULL, val) AS val, simpl FROM prior_staged"""

RESULTS_WITH_TESTS = f"""{BASE_CTES}
SELECT an_code, row_id, pat_code, val, simpl, test_name, is_qualitative, min_value, max_value, panel
FROM decoded"""

VERDICTS_WITH_NORMS = f"""{BASE_CTES}
SELECT row_id, an_code, val, simpl, is_qualitative, min_value, max_value, verdict FROM decoded"""

ABNORMAL_RESULTS = f"{BASE_CTES} SELECT {_DECODED_COLUMNS} FROM abnormal"

RESULTS_OF_FLAGGED = f"""{BASE_CTES}
SELECT pat_code, row_id, an_code, test_name, val, simpl, verdict
FROM abnormal QUALIFY count(*) OVER (PARTITION BY pat_code) >= 2"""

ABNORMAL_WITH_PATIENTS = f"""{BASE_CTES}
SELECT pat_code, row_id, an_code, test_name, val, simpl, verdict, patient_name, phone
FROM abnormal JOIN patients USING (pat_code)"""

LINES_OF_ALL_PATIENTS = f"""{BASE_CTES}
SELECT phone, patient_name, test_name, verdict FROM abnormal JOIN patients USING (pat_code)"""
