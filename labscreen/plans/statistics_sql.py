"""DuckDB SQL queries for exact test and laboratory statistics."""

from labscreen.plans.context_sql import BASE_CTES, VERDICT_COUNTS

_PATIENT_TEST_CTES = """
has_test AS (SELECT DISTINCT pat_code, an_code FROM abnormal),
everyone AS (SELECT count(DISTINCT pat_code) AS n FROM has_test)"""

ABNORMAL_RATES = f"""{BASE_CTES}
SELECT ['test', 'panel', 'all'][1 + grouping(panel) + grouping(an_code)] AS grain, panel, an_code,
    count(*) AS n_results, count(DISTINCT pat_code) AS n_patients, {VERDICT_COUNTS},
    avg((verdict IS NOT NULL)::INT) AS abnormal_rate
FROM filled GROUP BY ROLLUP (panel, an_code)"""

WEEKLY_POSITIVITY = f"""{BASE_CTES},
weeks AS (
    SELECT an_code, date_trunc('week', taken_at)::DATE AS week_start, count(*) AS n_tested,
        count(*) FILTER (simpl = 'Y') AS n_positive
    FROM decoded WHERE is_qualitative AND simpl IS NOT NULL AND taken_at IS NOT NULL GROUP BY ALL
)
SELECT a.*, a.n_positive / a.n_tested AS positivity,
    sum(b.n_positive) / sum(b.n_tested) AS positivity_4w
FROM weeks AS a JOIN weeks AS b
    ON b.an_code = a.an_code AND b.week_start BETWEEN a.week_start - 21 AND a.week_start
GROUP BY ALL"""

LAB_DRIFT = f"""{BASE_CTES},
shares AS (
    SELECT *, avg(if(verdict = 'Повышен', 1, 0)) OVER (PARTITION BY an_code) AS high_share,
        avg(if(verdict = 'Понижен', 1, 0)) OVER (PARTITION BY an_code) AS low_share
    FROM decoded
    WHERE NOT is_qualitative AND val IS NOT NULL AND lab_code IS NOT NULL AND taken_at IS NOT NULL
)
SELECT lab_code, date_trunc('month', taken_at)::DATE AS month_start, count(*) AS n_results,
    count(*) FILTER (verdict = 'Повышен') AS n_high, count(*) FILTER (verdict = 'Понижен') AS n_low,
    sum(high_share) AS expected_high, sum(low_share) AS expected_low
FROM shares GROUP BY ALL"""

VALUE_STATISTICS = f"""{BASE_CTES}
SELECT an_code, count(*) AS n_values, min(val) AS lowest, max(val) AS highest, avg(val) AS mean,
    stddev_samp(val) AS std_dev, quantile_cont(val, 0.25) AS p25, quantile_cont(val, 0.5) AS p50,
    quantile_cont(val, 0.75) AS p75
FROM measurements GROUP BY an_code"""

TRIMMED_INTERVALS = f"""{BASE_CTES},
kept (an_code, val, n_values, rounds) AS (
    SELECT an_code, val, count(*) OVER (PARTITION BY an_code) AS n, 0
    FROM measurements QUALIFY n >= 30
    UNION ALL
    SELECT an_code, val, n_values, rounds + 1 FROM (
        SELECT *, abs(val - avg(val) OVER w) > 3 * stddev_samp(val) OVER w
            AND min(val) OVER w < max(val) OVER w AS outlying
        FROM kept WINDOW w AS (PARTITION BY an_code)
    ) QUALIFY bool_or(outlying) OVER (PARTITION BY an_code) AND NOT outlying
)
SELECT an_code, n_values, count(*) AS n_kept, rounds, avg(val) AS mean,
    stddev_samp(val) AS std_dev, mean - 1.96 * std_dev AS lower_bound,
    mean + 1.96 * std_dev AS upper_bound
FROM kept GROUP BY an_code, n_values, rounds
QUALIFY rounds = max(rounds) OVER (PARTITION BY an_code)"""

ABNORMAL_PAIRS = f"""{BASE_CTES}, {_PATIENT_TEST_CTES},
sized AS (SELECT *, count(*) OVER (PARTITION BY an_code) AS n FROM has_test)
SELECT a.an_code AS an_code_a, b.an_code AS an_code_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
    count(*) * (FROM everyone) / (a.n * b.n) AS lift
FROM sized AS a JOIN sized AS b ON b.pat_code = a.pat_code AND a.an_code < b.an_code
GROUP BY a.an_code, b.an_code, a.n, b.n"""

FREQUENT_SETS = f"""{BASE_CTES}, {_PATIENT_TEST_CTES},
sets (pat_code, an_codes) AS (
    SELECT pat_code, [an_code] FROM has_test
    UNION ALL
    SELECT pat_code, list_append(an_codes, an_code) AS grown
    FROM sets JOIN has_test USING (pat_code)
    WHERE an_code > an_codes[-1] AND len(an_codes) < 5
    QUALIFY count(*) OVER (PARTITION BY grown) >= greatest(5, (FROM everyone) / 500)
)
SELECT an_codes, len(an_codes)::INT AS set_size, count(*) AS n_patients,
    count(*) / (FROM everyone) AS share
FROM sets WHERE len(an_codes) >= 3 GROUP BY an_codes"""

EXACT_PATIENT_COUNTS = f"""{BASE_CTES},
periods AS (
    SELECT *, unnest([coalesce(strftime(taken_at, '%Y-%m'), 'undated'), 'all']) AS period
    FROM decoded
)
SELECT an_code, period, count(*) AS n_rows, count(DISTINCT pat_code) AS patients_tested,
    count(DISTINCT pat_code) FILTER (verdict IS NOT NULL) AS patients_abnormal
FROM periods GROUP BY ALL"""

SORTED_VALUES = (
    f"{BASE_CTES} SELECT an_code, list(val ORDER BY val) FROM measurements GROUP BY ALL"
)

ROWS_PER_PATIENT = (
    f"{BASE_CTES} SELECT pat_code, count(*) AS n_rows FROM staged GROUP BY ALL"
)
