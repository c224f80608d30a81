"""DuckDB reference queries for the data quality audits."""

from labscreen.plans.context_sql import (
    MISSING_MARKERS_SQL,
    SPACES,
    BASE_CTES,
    parse_number_sql,
)

REJECTED_CELLS = f"""{BASE_CTES}
SELECT row_id, 'pat_code' AS column_name, source_file, sheet_row, code_cell AS cell,
    CASE WHEN code_cell IS NULL OR code_cell IN ({MISSING_MARKERS_SQL}) THEN 'missing'
        WHEN is_numeral THEN 'out_of_range' ELSE 'not_a_number' END AS reason
FROM checked WHERE pat_code IS NULL
UNION ALL
SELECT row_id, 'val', source_file, sheet_row, val_cell, 'not_a_number' FROM checked WHERE bad_val"""

UNRECOGNISED_VALUES = f"""{BASE_CTES}
SELECT regexp_replace(val_cell, '[0-9]+', '9', 'g') AS shape, count(*) AS n_rows,
    count(DISTINCT val_cell) AS n_texts, count(DISTINCT source_file) AS n_files,
    first(val_cell ORDER BY row_id) AS example
FROM checked WHERE bad_val GROUP BY ALL"""

REPAIRED_VALUES = f"""{BASE_CTES},
reread AS (
    SELECT row_id, pat_code, an_code, trim(val_cell, {SPACES} || chr(160)) AS bare,
        regexp_replace(lower(bare), '\\.$', '') AS word,
        {parse_number_sql("replace(bare, ',', '.')")} AS measured,
        CASE WHEN word IN ('отр', 'отриц', 'отрицательно', 'отрицательный', '-') THEN 'N'
             WHEN word IN ('положит', 'положительно', 'положительный', '+') THEN 'Y' END AS flag
    FROM checked WHERE bad_val AND pat_code IS NOT NULL
)
SELECT row_id, pat_code, an_code, if(isnan(measured), NULL, measured) AS val, flag AS simpl,
    flag IS NOT NULL OR measured IS NOT NULL AS repaired
FROM reread"""

FILE_QUALITY = f"""{BASE_CTES}
SELECT source_file, count(*) AS n_rows, count(*) FILTER (rejected) AS n_rejected,
    count(*) FILTER (NOT rejected AND val IS NULL AND simpl IS NULL) AS n_blank,
    count(*) FILTER (NOT rejected AND t.an_code IS NULL) AS n_unknown_test,
    count(*) FILTER (NOT rejected AND p.pat_code IS NULL) AS n_unknown_patient,
    count(*) FILTER (NOT rejected AND taken_at IS NULL) AS n_undated,
    count(*) FILTER (NOT rejected AND received_at > taken_at + INTERVAL 7 DAY) AS n_late
FROM checked AS c
LEFT JOIN test_catalog AS t ON t.an_code = c.an_code
LEFT JOIN patients AS p ON p.pat_code = c.pat_code
GROUP BY source_file"""

TURNAROUND_HOURS = f"""{BASE_CTES},
timed AS (
    SELECT *, (epoch_us(received_at) - epoch_us(taken_at)) // 3600000000 AS waited
    FROM abnormal WHERE taken_at <= received_at
)
SELECT lab_code, date_trunc('month', received_at)::DATE AS month_start, count(*) AS n_abnormal,
    quantile_disc(waited, 0.5) AS median_hours, quantile_disc(waited, 0.95) AS p95_hours,
    max(waited) AS max_hours
FROM timed GROUP BY ALL"""

SCREENING_FUNNEL = f"""{BASE_CTES},
fated AS (
    SELECT row_id, if(rejected, NULL, c.pat_code) AS patient,
        CASE WHEN rejected THEN 'rejected'
            WHEN d.pat_code IS NULL THEN 'unknown_test'
            WHEN verdict IS NULL THEN 'no_verdict'
            WHEN count(verdict) OVER (PARTITION BY c.pat_code) = 1 THEN 'single_abnormal'
            WHEN c.pat_code NOT IN (SELECT pat_code FROM patients) THEN 'unknown_patient'
            ELSE 'reported' END AS fate
    FROM checked AS c LEFT JOIN (SELECT row_id, pat_code, verdict FROM decoded) AS d USING (row_id)
)
SELECT fate, count(row_id) AS n_rows, count(DISTINCT patient) AS n_patients
FROM unnest(['rejected', 'unknown_test', 'no_verdict', 'single_abnormal', 'unknown_patient',
    'reported']) AS fates (fate)
LEFT JOIN fated USING (fate) GROUP BY fate"""

UNKNOWN_CODES = f"""{BASE_CTES}
SELECT 'test' AS kind, an_code AS code, count(*) AS n_rows, min(row_id) AS first_row_id
FROM staged ANTI JOIN test_catalog USING (an_code) WHERE an_code IS NOT NULL GROUP BY an_code
UNION ALL
SELECT 'patient', pat_code::VARCHAR, count(*), min(row_id)
FROM staged ANTI JOIN patients USING (pat_code) GROUP BY pat_code"""

# DuckDB measures edit distance in bytes, so map each pair's characters to ASCII first.
SUGGESTED_CODES = f"""{BASE_CTES},
typos AS (
    SELECT an_code, count(*) AS n_rows FROM staged ANTI JOIN test_catalog USING (an_code)
    WHERE an_code IS NOT NULL GROUP BY an_code
),
pairs AS (
    SELECT typos.an_code, c.an_code AS candidate,
        upper(trim(typos.an_code, {SPACES})) AS typed, upper(trim(c.an_code, {SPACES})) AS meant,
        (SELECT string_agg(chr(range::INT), '') FROM range(1, 128)) AS ascii
    FROM typos JOIN test_catalog AS c
        ON length(trim(typos.an_code, {SPACES})) <= length(c.an_code) + 2
),
nearest AS (
    SELECT an_code, candidate, levenshtein(translate(typed, typed || meant, ascii),
        translate(meant, typed || meant, ascii))::INT AS distance
    FROM pairs WHERE distance <= 2 QUALIFY distance = min(distance) OVER (PARTITION BY an_code)
)
SELECT an_code, n_rows, min(candidate) AS suggestion, distance, count(candidate) AS n_candidates
FROM typos LEFT JOIN nearest USING (an_code) GROUP BY ALL"""

_NO_NORM_PREDICATE = """NOT is_qualitative AND coalesce(isnan(min_value), true)
    AND coalesce(isnan(max_value), true)"""

UNDECIDED_RESULTS = f"""{BASE_CTES}
SELECT row_id, pat_code, an_code,
    CASE WHEN val IS NULL AND simpl IS NULL THEN 'no_value'
        WHEN is_qualitative IS NULL THEN 'unknown_kind'
        WHEN is_qualitative = (val IS NOT NULL) THEN 'wrong_kind'
        WHEN {_NO_NORM_PREDICATE} THEN 'no_norm' END AS reason
FROM decoded WHERE verdict IS NULL AND reason IS NOT NULL"""

CATALOG_PROBLEMS = f"""
WITH tests AS (
    SELECT *, (SELECT count(*) FROM raw_results AS r WHERE r.an_code = c.an_code) AS n_results,
        count(*) OVER (PARTITION BY test_name) AS n_namesakes
    FROM test_catalog AS c
), problems AS (
    SELECT an_code, unnest([
        if(coalesce(test_name, '') = '', 'no_name', NULL),
        if(test_name <> '' AND n_namesakes > 1, 'shared_name', NULL),
        if(is_qualitative IS NULL, 'unknown_kind', NULL),
        if({_NO_NORM_PREDICATE}, 'no_norm', NULL),
        if(min_value > max_value AND NOT isnan(min_value), 'inverted_norm', NULL),
        if(an_code IN ({MISSING_MARKERS_SQL}), 'marker_code', NULL),
        if(n_results = 0, 'unused', NULL)]) AS problem, n_results
    FROM tests
)
SELECT * FROM problems WHERE problem IS NOT NULL"""

REPEATED_SAMPLES = f"""{BASE_CTES}
SELECT pat_code, an_code, taken_at, count(*) AS n_rows, count(DISTINCT source_file) AS n_files,
    count(DISTINCT (val, simpl)) AS n_values, min(row_id) AS first_row_id
FROM staged WHERE an_code IS NOT NULL AND taken_at IS NOT NULL
GROUP BY ALL HAVING n_rows >= 2"""

RESENT_FILES = """
WITH contents AS (
    SELECT source_file, min(received_at) AS arrived_at, count(*) AS n_rows,
        list_sort(list((pat_code, an_code, val, taken_at))) AS content
    FROM raw_results GROUP BY source_file
)
SELECT source_file,
    first_value(source_file) OVER (PARTITION BY content ORDER BY arrived_at, source_file)
        AS original_file,
    n_rows
FROM contents QUALIFY source_file <> original_file"""
