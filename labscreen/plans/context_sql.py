"""Shared CTEs and SQL builders for the DuckDB reference queries."""

from labscreen.vocabulary import MISSING_MARKERS

MISSING_MARKERS_SQL = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
SPACES = "chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' '"
NUMBER_PATTERN = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"
VERDICT_COUNTS = """
    count(*) FILTER (verdict = 'Повышен') AS n_high,
    count(*) FILTER (verdict = 'Понижен') AS n_low,
    count(*) FILTER (verdict = 'Положительный') AS n_positive"""


def parse_number_sql(text_expr: str) -> str:
    """Build a SQL expression that parses a trimmed string as a double, or null if invalid."""
    non_finite_pattern = "'[+-]?(?i:nan|inf|infinity)'"
    return f"""CASE WHEN regexp_full_match({text_expr}, {NUMBER_PATTERN} || '|' || {non_finite_pattern})
        THEN CAST(ltrim({text_expr}, '+') AS DOUBLE) END"""


def verdict(lower_bound: str = "min_value", upper_bound: str = "max_value") -> str:
    """Build a SQL expression that classifies a result against the given bounds."""
    return f"""CASE
        WHEN is_qualitative AND simpl = 'Y' THEN 'Положительный'
        WHEN NOT is_qualitative AND val > {upper_bound} AND NOT isnan(val) THEN 'Повышен'
        WHEN NOT is_qualitative AND val < {lower_bound} AND NOT isnan({lower_bound}) THEN 'Понижен' END"""


def decoded(staged_relation: str) -> str:
    """Build a query that joins staged rows to the test catalog and adds their verdicts."""
    return f"SELECT *, {verdict()} AS verdict FROM {staged_relation} JOIN test_catalog USING (an_code)"


def build_report_sql(decoded_relation: str, count_expr: str = "*") -> str:
    """Build a query that selects the report rows from a relation of decoded results."""
    return f"""SELECT * FROM {decoded_relation} JOIN patients USING (pat_code) WHERE verdict IS NOT NULL
        QUALIFY count({count_expr}) OVER (PARTITION BY pat_code) >= 2"""


def checked(raw_relation: str) -> str:
    """Build a query that parses raw rows into typed results.

    Patient codes are truncated to integers by shifting the decimal point in the digit string.
    """
    return f"""
    WITH trimmed AS (
        SELECT * EXCLUDE (pat_code, an_code, val),
            pat_code AS code_cell, an_code AS test_cell, val AS val_cell,
            trim(pat_code, {SPACES}) AS code_text, trim(val, {SPACES}) AS val_text,
            CASE WHEN val IN ('Отриц.', 'Отр', '-') THEN 'N'
                 WHEN val IN ('Положительно', 'Положит.', '+') THEN 'Y' END AS simpl
        FROM {raw_relation}
    ), split AS (
        SELECT *, {parse_number_sql("val_text")} AS measured,
            regexp_full_match(code_text, {NUMBER_PATTERN}) AS is_numeral,
            ltrim(replace(regexp_extract(code_text, '[0-9.]+'), '.', ''), '0') AS digits,
            coalesce(TRY_CAST(regexp_extract(code_text, '[eE]\\+?(.*)', 1) AS DOUBLE), 0)
                - length(regexp_extract(code_text, '\\.([0-9]*)', 1)) + length(digits) AS width
        FROM trimmed
    )
    SELECT * EXCLUDE (code_text, val_text, measured, digits, width),
        CASE WHEN NOT is_numeral THEN NULL
             WHEN digits = '' OR width <= 0 THEN 0
             WHEN width <= 19 THEN TRY_CAST(
                 regexp_extract(code_text, '^-?') || rpad(digits, width::INT, '0') AS BIGINT)
        END AS pat_code,
        CASE WHEN test_cell NOT IN ({MISSING_MARKERS_SQL}) THEN test_cell END AS an_code,
        CASE WHEN NOT isnan(measured) THEN measured END AS val,
        coalesce(val_cell NOT IN ({MISSING_MARKERS_SQL}), false) AND simpl IS NULL AND measured IS NULL
            AS bad_val
    FROM split"""


BASE_CTES = f"""
WITH RECURSIVE
checked AS (SELECT *, pat_code IS NULL OR bad_val AS rejected FROM ({checked("raw_results")})),
staged AS (SELECT * FROM checked WHERE NOT rejected),
decoded AS ({decoded("staged")}),
abnormal AS (SELECT * FROM decoded WHERE verdict IS NOT NULL),
filled AS (SELECT * FROM decoded WHERE val IS NOT NULL OR simpl IS NOT NULL),
measurements AS (SELECT * FROM decoded WHERE NOT is_qualitative AND isfinite(val)),
report AS ({build_report_sql("decoded")}),
prior_decoded AS ({decoded("prior_staged")})"""

CORRECTION_CTES = f"""{BASE_CTES},
valid AS (
    SELECT * FROM ({checked("result_corrections")})
    WHERE change_kind = 'withdraw' OR (change_kind = 'set' AND pat_code IS NOT NULL AND NOT bad_val)
),
winners AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY issued_at DESC, correction_id DESC) = 1
),
corrected AS (
    SELECT row_id, pat_code, an_code, val, simpl, NULL::BIGINT AS correction_id
    FROM staged WHERE row_id NOT IN (SELECT row_id FROM winners)
    UNION ALL
    SELECT row_id, pat_code, an_code, val, simpl, correction_id
    FROM winners WHERE change_kind = 'set'
)"""
