"""DuckDB SQL queries for the reports and worklists."""

from labscreen.plans.context_sql import (
    CORRECTION_CTES,
    SPACES,
    BASE_CTES,
    VERDICT_COUNTS,
    decoded,
    build_report_sql,
)

_REPORT_COLUMNS = "phone, patient_name, test_name, verdict"
_LATEST_CTE = """
latest AS (
    SELECT * FROM filled QUALIFY row_number() OVER (
        PARTITION BY pat_code, an_code ORDER BY taken_at DESC NULLS LAST, row_id DESC) = 1
)"""
_PERSON_CTES = """
edges AS (
    SELECT unnest([pat_code, same_as]) AS card, unnest([same_as, pat_code]) AS other
    FROM patient_links WHERE pat_code IS NOT NULL AND same_as IS NOT NULL
),
reached (card, origin) AS (
    SELECT card, card FROM edges GROUP BY card HAVING card <= min(other)
    UNION
    SELECT edges.other, reached.origin FROM reached JOIN edges USING (card)
),
persons AS (SELECT card AS pat_code, min(origin) AS person_code FROM reached GROUP BY ALL)"""
_PATIENT_COUNTS = f"""{BASE_CTES}
SELECT pat_code, count(*) AS n_abnormal, count(DISTINCT an_code) AS n_tests, {VERDICT_COUNTS}
FROM abnormal GROUP BY pat_code"""

ABNORMAL_REPORT = f"{BASE_CTES} SELECT {_REPORT_COLUMNS} FROM report"

REPORT_WITH_ROW_IDS = f"{BASE_CTES} SELECT row_id, {_REPORT_COLUMNS} FROM report"

REPORT_BY_LAB = f"{BASE_CTES} SELECT lab_code, {_REPORT_COLUMNS} FROM report"

DISTINCT_TESTS_REPORT = f"{BASE_CTES} SELECT {_REPORT_COLUMNS} FROM ({build_report_sql('decoded', 'DISTINCT an_code')})"

DEDUPLICATED_REPORT = f"""{BASE_CTES},
once AS (
    SELECT * FROM abnormal QUALIFY taken_at IS NULL
        OR row_id = min(row_id) OVER (PARTITION BY pat_code, an_code, val, simpl, taken_at)
)
SELECT row_id, {_REPORT_COLUMNS} FROM ({build_report_sql("once")})"""

LATEST_RESULTS_REPORT = f"""{BASE_CTES}, {_LATEST_CTE}
SELECT pat_code, an_code, row_id, {_REPORT_COLUMNS} FROM ({build_report_sql("latest")})"""

LATEST_OUTCOMES = f"""{BASE_CTES}, {_LATEST_CTE}
SELECT pat_code, an_code, coalesce(verdict, 'none') AS outcome FROM latest"""

REPORT_CHANGES = f"""{CORRECTION_CTES},
redecoded AS ({decoded("corrected")})
SELECT row_id,
    CASE WHEN o.verdict IS NULL THEN 'added' WHEN n.verdict IS NULL THEN 'removed'
        ELSE 'altered' END AS line_change,
    coalesce(n.pat_code, o.pat_code) AS pat_code, coalesce(n.an_code, o.an_code) AS an_code,
    o.verdict AS old_verdict, n.verdict AS new_verdict
FROM report AS o FULL JOIN ({build_report_sql("redecoded")}) AS n USING (row_id)
WHERE (o.pat_code, o.an_code, o.verdict) IS DISTINCT FROM (n.pat_code, n.an_code, n.verdict)"""

LINKED_GROUPS = f"""WITH RECURSIVE {_PERSON_CTES}
SELECT *, count(*) OVER (PARTITION BY person_code) AS n_cards FROM persons"""

PERSON_REPORT = f"""{BASE_CTES}, {_PERSON_CTES},
contacts AS (
    SELECT coalesce(person_code, pat_code) AS person, phone, patient_name
    FROM patients LEFT JOIN persons USING (pat_code)
    QUALIFY pat_code = min(pat_code) OVER (PARTITION BY person)
)
SELECT row_id, person AS person_code, pat_code, {_REPORT_COLUMNS}
FROM abnormal LEFT JOIN persons USING (pat_code)
JOIN contacts ON person = coalesce(persons.person_code, pat_code)
QUALIFY count(*) OVER (PARTITION BY person) >= 2"""

SUGGESTED_LINKS = f"""WITH RECURSIVE {_PERSON_CTES},
cards AS (
    SELECT pat_code, coalesce(person_code, pat_code) AS person,
        lower(translate(patient_name, {SPACES}, '')) AS name,
        right(regexp_replace(phone, '[^0-9]', '', 'g'), 10) AS number
    FROM patients LEFT JOIN persons USING (pat_code) WHERE name <> '' AND length(number) = 10
)
SELECT pat_code, min(pat_code) OVER alike AS same_as, count(*) OVER alike AS n_cards
FROM cards WINDOW alike AS (PARTITION BY name, number)
QUALIFY person <> arg_min(person, pat_code) OVER alike"""

FLAGGED_PATIENTS = f"{_PATIENT_COUNTS} HAVING n_abnormal >= 2"

FLAGGED_BY_DISTINCT_TESTS = f"{_PATIENT_COUNTS} HAVING n_tests >= 2"

FLAG_CHANGES = f"""{BASE_CTES},
earlier AS (SELECT pat_code, count(verdict) AS n FROM prior_decoded GROUP BY ALL),
later AS (SELECT pat_code, count(verdict) AS n FROM decoded GROUP BY ALL)
SELECT pat_code, coalesce(earlier.n, 0) AS n_before, coalesce(later.n, 0) AS n_now,
    CASE WHEN n_now >= 2 THEN if(n_before >= 2, 'still', 'new')
        ELSE if(later.n IS NULL, 'untested', 'cleared') END AS status
FROM earlier FULL JOIN later USING (pat_code)
WHERE n_before >= 2 OR n_now >= 2"""

CALL_LIST = f"""{BASE_CTES}
SELECT pat_code, phone, patient_name, count(*) AS n_abnormal,
    list_sort(list(DISTINCT coalesce(test_name, an_code) || ': ' || verdict)) AS findings,
    max(taken_at) AS last_abnormal_at
FROM report GROUP BY ALL"""

UNREACHABLE_PATIENTS = f"""{BASE_CTES},
flagged AS (
    SELECT pat_code, count(*) AS n_abnormal,
        last(lab_code ORDER BY received_at, row_id) AS lab_code
    FROM abnormal GROUP BY pat_code HAVING n_abnormal >= 2
),
cards AS (
    SELECT pat_code, length(regexp_replace(coalesce(phone, ''), '[^0-9]', '', 'g')) AS digits
    FROM patients
)
SELECT pat_code, n_abnormal,
    CASE WHEN digits IS NULL THEN 'no_card' WHEN digits = 0 THEN 'no_phone'
        ELSE 'short_phone' END AS reason,
    lab_code
FROM flagged LEFT JOIN cards USING (pat_code)
WHERE digits IS NULL OR digits < 10"""

THRESHOLD_SWEEP = f"""{BASE_CTES},
counts AS (
    SELECT count(*) AS n_rows, count(DISTINCT an_code) AS n_tests
    FROM abnormal JOIN patients USING (pat_code) GROUP BY pat_code
),
grid AS (SELECT unnest(['rows', 'tests']) AS counted_by, range::INT AS threshold FROM range(1, 11))
SELECT counted_by, threshold, count(n_rows) AS n_patients,
    coalesce(sum(n_rows), 0)::BIGINT AS n_report_rows
FROM grid LEFT JOIN counts ON if(counted_by = 'rows', n_rows, n_tests) >= threshold
GROUP BY ALL"""

WORST_DEVIATIONS = f"""{BASE_CTES},
worst AS (
    SELECT *, if(verdict = 'Повышен', val, -val) AS severity
    FROM measurements WHERE verdict IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY an_code, verdict, pat_code ORDER BY severity DESC, row_id) = 1
)
SELECT an_code, verdict,
    (row_number() OVER (PARTITION BY an_code, verdict ORDER BY severity DESC, row_id))::INT
        AS rank_no,
    row_id, pat_code, val, if(verdict = 'Повышен', val - max_value, min_value - val) AS excess
FROM worst QUALIFY rank_no <= 10"""
