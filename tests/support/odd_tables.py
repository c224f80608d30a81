"""Small input tables covering edge cases: ties, duplicates, nulls, boundary values and hot keys.

All names, phone numbers, results and malformed cells are synthetic test data.
"""

import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from labscreen import schemas
from tests.support.workbooks import build_workbook

SCHEMAS = {
    "raw_results": schemas.RAW_RESULTS,
    "workbooks": schemas.WORKBOOKS,
    "test_catalog": schemas.TEST_CATALOG,
    "patients": schemas.PATIENTS,
    "prior_staged": schemas.STAGED,
    "result_corrections": schemas.RESULT_CORRECTIONS,
    "norm_revisions": schemas.NORM_REVISIONS,
    "patient_links": schemas.PATIENT_LINKS,
}

_POOLED = 999999
_LARGEST = 2**63 - 1
_SMALLEST = -(2**63)

_CATALOG = [
    ("HGB", "Гемоглобин", False, 4.0, 6.0, "blood"),
    ("hgb", "Гемоглобин", False, 5.0, 5.0, "blood"),
    ("GLU", "=Glucose <&>", False, None, 5.0, "sugar"),
    ("A B", None, False, 3.0, None, None),
    ("A.B", "", False, 7.0, 2.0, None),
    ("КД-4", "Long " * 300, False, nan, 4.0, ""),
    ("4071", "NA", False, nan, nan, "sugar"),
    ("INF", "12", False, -inf, inf, "sugar"),
    ("HBS", "Line\r\nbreak\x01_x0041_", True, 1.0, 2.0, "virus"),
    ("HCV", "+Anti", True, None, None, "virus"),
    ("UNK", " Padded ", None, 1.0, 2.0, "virus"),
    ("NA", "Sodium", False, 1.0, 2.0, "blood"),
    ("IDLE", "Never ordered", False, None, None, "spare"),
]
_USED_TESTS = [test[0] for test in _CATALOG[:-1]]
_EDGE_CASE_TEST_CODES = [
    None,
    "",
    " HGB",
    "Hgb",
    "НGB",
    "HGBXX",
    "HGBXXX",
    "GL",
    "\tglu\n",
    "😀",
    "кд-4",
    " ",
]
_EDGE_CASE_PATIENT_CODES = [
    *(
        "7.0",
        "7.9",
        "007",
        " 8 ",
        "0.8E+1",
        "80e-1",
        "+9",
        "-0.5",
        "9007199254740993.7",
    ),
    *(str(_LARGEST), str(_SMALLEST), "6.99999999999999999999999"),
]
_INVALID_PATIENT_CODES = [
    None,
    "",
    "N/A",
    "без карты",
    "7 7",
    "inf",
    "1e19",
    str(_LARGEST + 1),
    "７",
]
_EDGE_CASE_VALUES = [
    *(
        None,
        "",
        "NA",
        "nan",
        " NAN ",
        "inf",
        "-Infinity",
        "1e999",
        "-0.0",
        "0",
        "5.0",
        " 5 ",
    ),
    *(".5", "5.", "+5", "-1", "1E-3", "5000", "+", "Отр"),
]
_INVALID_VALUES = [
    *(
        "1,5",
        "<5",
        "1.5d",
        "1_0",
        "0x1p3",
        "5\xa0",
        " ",
        "отр",
        "ПОЛОЖИТЕЛЬНО.",
        " + ",
        "Oтр",
    ),
    *("1,5,5", "nan\xa0", "１２", "a remark " * 50),
]
_LABS = ["L01", "L01", "L02", "l02", None, "", "a/b c%2F", "_x", "..", "Лаб" * 60]
_DELAYS = [
    timedelta(hours=hours) for hours in (0, 1, 5, 12, 13, 25, 30, 168, 169, 24 * 40, -3)
]


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read_table(data_dir: str, name: str) -> list[tuple]:
    """Read a Parquet table from ``data_dir`` as a list of tuples."""
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=SCHEMAS[name].names)
    return [tuple(record.values()) for record in table.to_pylist()]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate all input tables. About a third of the results share one (patient, test) hot key."""
    rng = random.Random(seed)
    raw_results = _generate_raw_results(rng)
    return {
        "raw_results": raw_results,
        "workbooks": _generate_workbooks(rng),
        "test_catalog": _CATALOG,
        "patients": _generate_patients(rng),
        "prior_staged": _generate_prior_staged(rng),
        "result_corrections": _generate_corrections(
            rng, [row[0] for row in raw_results]
        ),
        "norm_revisions": _generate_revisions(rng, [row[4] for row in raw_results]),
        "patient_links": _generate_links(rng),
    }


def _cells(rng: random.Random, pat_code: int, sound: bool) -> tuple:
    if rng.random() < 1 / 3:
        return str(_POOLED), "HGB", str(rng.randint(2, 8))
    test_code = rng.choice(_USED_TESTS)
    qualitative_values = ["+", "Положит.", "Положительно", "-", "Отриц."]
    value = (
        rng.choice(qualitative_values)
        if test_code in ("HBS", "HCV")
        else str(rng.randint(2, 18) / 2)
    )

    def sample_cell(default: str, edge_cases: list, invalid: list) -> str | None:
        return (
            default
            if rng.random() < 0.85
            else rng.choice(edge_cases if sound else edge_cases + invalid)
        )

    raw_pat_code = sample_cell(
        str(pat_code), _EDGE_CASE_PATIENT_CODES, _INVALID_PATIENT_CODES
    )
    return (
        raw_pat_code,
        sample_cell(test_code, _EDGE_CASE_TEST_CODES, []),
        sample_cell(value, _EDGE_CASE_VALUES, _INVALID_VALUES),
    )


def _generate_raw_results(rng: random.Random) -> list[tuple]:
    # 02:30 on 9 March falls in the DST gap of the session time zone.
    start = datetime(2025, 3, 9, 2, 30)
    files = []
    for file_index in range(45):
        received_at = start + timedelta(
            days=rng.choice([0, 30, 60, 210, 240]) + rng.randint(0, 9)
        )
        lab, records = rng.choice(_LABS), []
        for _ in range(rng.randint(1, 8)):
            pat_code = rng.randint(1, 14) if rng.random() < 0.7 else rng.randint(15, 70)
            taken_at = (
                None if rng.random() < 0.08 else received_at - rng.choice(_DELAYS)
            )
            records += [
                (*_cells(rng, pat_code, sound=file_index % 3 == 0), taken_at, lab)
                for _ in range(rng.randint(1, 14))
            ]
        files.append((f"Выгрузка {file_index}.xlsx", received_at, records))
    for name, received_at, records in files[:3]:
        files.append(
            (f"again {name}", received_at + timedelta(days=100), records[::-1])
        )
        files.append((f"at once {name}", received_at, records))
        files.append((f"doubled {name}", received_at, records + records[:1]))

    rows = [
        (*record, name, sheet_row, received_at + timedelta(days=70 * (sheet_row == 40)))
        for name, received_at, records in files
        for sheet_row, record in enumerate(records, start=2)
    ]
    row_ids = [_LARGEST, _SMALLEST, *rng.sample(range(-500, 5000), len(rows) - 2)]
    return [(row_id, *row) for row_id, row in zip(row_ids, rows, strict=True)]


def _generate_workbooks(rng: random.Random) -> list[tuple]:
    def generate_rows(sound: bool) -> list[tuple]:
        return [_cells(rng, rng.randint(1, 20), sound) for _ in range(40)]

    contents = [
        *(build_workbook(*generate_rows(sound=index > 1)) for index in range(6)),
        build_workbook(
            (7, 1, "HGB", "x"),
            (),
            ("NA", "NA", "NA"),
            header=("VAL", "PAT_CODE", "AN_CODE"),
        ),
        build_workbook(),
        build_workbook((1, "HGB", 7), sheet="Hard"),
        build_workbook((1, "HGB"), header=("PAT_CODE", "AN_CODE")),
        build_workbook((1, "HGB", 7))[:-30],
        *(b"not a workbook", b"", None),
    ]
    return [
        (
            index - 2,
            f"file {index % 3}.xlsx",
            datetime(2025, 1, 1 + index // 2),
            content,
        )
        for index, content in enumerate(contents + contents[2:3])
    ]


def _generate_patients(rng: random.Random) -> list[tuple]:
    names = ["Пациент А", "Пациент А", "=Patient <&>", " Padded\n", "NA", "", None]
    phones = [
        "+7 (000) 000-00-01",
        "80000000002",
        "000-00-03",
        "нет",
        "００００００００００",
        "",
        None,
    ]
    pat_codes = [*range(0, 12), *range(14, 60), _POOLED, _LARGEST, 9007199254740993]
    return [(pat_code, rng.choice(names), rng.choice(phones)) for pat_code in pat_codes]


def _generate_prior_staged(rng: random.Random) -> list[tuple]:
    values = [(v, None) for v in (1.0, 5.0, 9.5, nan, inf, -inf, None)] + [
        (None, "Y"),
        (9.0, "N"),
    ]
    pat_codes = [*range(90), *[_POOLED] * 40, _LARGEST, _SMALLEST]
    test_codes = [*_USED_TESTS, None, "HGB ", ""]
    return [
        (rng.choice(pat_codes), rng.choice(test_codes), *rng.choice(values))
        for _ in range(700)
    ]


def _generate_corrections(rng: random.Random, row_ids: list[int]) -> list[tuple]:
    target_ids = [
        *row_ids[:2],
        *rng.sample(row_ids, 150),
        *range(6000, 6020),
        *[row_ids[9]] * 80,
    ]
    corrections = [
        (
            correction_id,
            rng.choice(target_ids),
            rng.choice(["set"] * 6 + ["withdraw"] * 3 + ["SET", None]),
            *_cells(rng, rng.randint(1, 70), sound=False),
            datetime(2025, 6, rng.randint(1, 4)),
        )
        for correction_id in range(400)
    ]
    return rng.sample(corrections + corrections[:60], 460)


def _generate_revisions(
    rng: random.Random, sample_times: list[datetime | None]
) -> list[tuple]:
    effective_times = [
        *rng.sample(sample_times, 4),
        None,
        datetime(2020, 1, 1),
        datetime(2030, 1, 1),
    ]
    test_codes = ["HGB", "GLU", "A.B", "HBS", "UNK", "XXX", None]
    bounds = [None, nan, 3.0, 5.0, 7.0]
    return [
        (
            revision_id,
            rng.choice(test_codes),
            rng.choice(effective_times),
            *rng.choices(bounds, k=2),
        )
        for revision_id in rng.sample(range(100), 40)
    ]


def _generate_links(rng: random.Random) -> list[tuple]:
    chain = rng.sample(range(60, 200), 140)
    links = [
        *zip(chain, chain[1:], strict=False),
        *((pat_code, _POOLED) for pat_code in range(300, 380)),
        *(
            (12, 13),
            (13, 30),
            (30, 12),
            (13, 12),
            (40, 41),
            (41, 40),
            (42, 42),
            (_POOLED, 50),
        ),
        *(
            (43, None),
            (None, 44),
            (None, None),
            (_LARGEST, _SMALLEST),
            (45, 46),
            (45, 46),
        ),
    ]
    return [(link_id, *link) for link_id, link in enumerate(links)]
