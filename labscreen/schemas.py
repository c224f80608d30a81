"""Schemas of the tables that the jobs read and write."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_BINARY = BinaryType()
_BOOLEAN = BooleanType()
_DATE = DateType()
_DOUBLE = DoubleType()
_INT = IntegerType()
_LONG = LongType()
_STRING = StringType()
_TIMESTAMP_NTZ = TimestampNTZType()


def _columns(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


_CELL_FIELDS = dict(pat_code=_STRING, an_code=_STRING, val=_STRING)
_RESULT_FIELDS = dict(pat_code=_LONG, an_code=_STRING, val=_DOUBLE, simpl=_STRING)
_DECODED_FIELDS = dict(
    pat_code=_LONG,
    an_code=_STRING,
    test_name=_STRING,
    val=_DOUBLE,
    simpl=_STRING,
    verdict=_STRING,
)
_NORM_FIELDS = dict(min_value=_DOUBLE, max_value=_DOUBLE)
_LOCATION_FIELDS = dict(source_file=_STRING, sheet_row=_INT)
_REPORT_FIELDS = dict(
    phone=_STRING, patient_name=_STRING, test_name=_STRING, verdict=_STRING
)
_PROVENANCE_FIELDS = dict(
    taken_at=_TIMESTAMP_NTZ,
    lab_code=_STRING,
    **_LOCATION_FIELDS,
    received_at=_TIMESTAMP_NTZ,
)
_RAW_FIELDS = dict(row_id=_LONG, **_CELL_FIELDS, **_PROVENANCE_FIELDS)
_TEST_FIELDS = dict(is_qualitative=_BOOLEAN, **_NORM_FIELDS, panel=_STRING)
_CORRECTION_FIELDS = dict(
    correction_id=_LONG,
    row_id=_LONG,
    change_kind=_STRING,
    **_CELL_FIELDS,
    issued_at=_TIMESTAMP_NTZ,
)
_VERSION_FIELDS = dict(
    row_id=_LONG, issued_at=_TIMESTAMP_NTZ, correction_id=_LONG, withdrawn=_BOOLEAN
)

# Inputs.
RAW_RESULTS = _columns(**_RAW_FIELDS)
WORKBOOKS = _columns(
    workbook_id=_LONG, file_name=_STRING, received_at=_TIMESTAMP_NTZ, file_bytes=_BINARY
)
TEST_CATALOG = _columns(an_code=_STRING, test_name=_STRING, **_TEST_FIELDS)
PATIENTS = _columns(pat_code=_LONG, patient_name=_STRING, phone=_STRING)
RESULT_CORRECTIONS = _columns(**_CORRECTION_FIELDS)
NORM_REVISIONS = _columns(
    revision_id=_LONG, an_code=_STRING, valid_from=_TIMESTAMP_NTZ, **_NORM_FIELDS
)
PATIENT_LINKS = _columns(link_id=_LONG, pat_code=_LONG, same_as=_LONG)

# Staging tables: typed results with optional lineage columns.
STAGED = _columns(**_RESULT_FIELDS)
STAGED_BY_ID = _columns(row_id=_LONG, **_RESULT_FIELDS)
STAGED_BY_LOCATION = _columns(**_LOCATION_FIELDS, **_RESULT_FIELDS)
STAGED_BY_LOAD = _columns(
    row_id=_LONG, **_RESULT_FIELDS, source_file=_STRING, load_no=_INT
)
STAGED_DATED = _columns(row_id=_LONG, **_RESULT_FIELDS, taken_at=_TIMESTAMP_NTZ)
STAGED_CORRECTED = _columns(row_id=_LONG, **_RESULT_FIELDS, correction_id=_LONG)

# Outputs.
DECODED = _columns(**_DECODED_FIELDS)
DECODED_BY_ID = _columns(row_id=_LONG, **_DECODED_FIELDS)
DECODED_FULL = _columns(
    row_id=_LONG, **_DECODED_FIELDS, **_PROVENANCE_FIELDS, **_TEST_FIELDS
)
REPORT = _columns(**_REPORT_FIELDS)
REPORT_BY_ID = _columns(row_id=_LONG, **_REPORT_FIELDS)
REPORT_LINES = _columns(row_id=_LONG, pat_code=_LONG, **_REPORT_FIELDS)
RESULT_HISTORY = _columns(
    row_id=_LONG,
    version_no=_INT,
    correction_id=_LONG,
    withdrawn=_BOOLEAN,
    **_RESULT_FIELDS,
    valid_from=_TIMESTAMP_NTZ,
    valid_to=_TIMESTAMP_NTZ,
)
DAILY_COUNTS = _columns(
    sample_date=_DATE,
    an_code=_STRING,
    n_results=_LONG,
    n_high=_LONG,
    n_low=_LONG,
    n_positive=_LONG,
)
VISIT_ALERTS = _columns(
    pat_code=_LONG,
    started_at=_TIMESTAMP_NTZ,
    ended_at=_TIMESTAMP_NTZ,
    n_results=_LONG,
    n_abnormal_tests=_LONG,
)

# Quarantine tables for rejected input.
REJECTED_ROWS = _columns(**_RAW_FIELDS, pat_code_fault=_STRING, val_fault=_STRING)
REJECTED_CELLS = _columns(
    row_id=_LONG, column_name=_STRING, **_LOCATION_FIELDS, cell=_STRING, reason=_STRING
)
REJECTED_WORKBOOKS = _columns(source_file=_STRING, status=_STRING, detail=_STRING)
INVALID_CORRECTIONS = _columns(**_CORRECTION_FIELDS, reason=_STRING)

# State that incremental jobs persist between runs.
LOADED_FILES = _columns(source_file=_STRING, load_no=_INT)
PROCESSED_IDS = _columns(row_id=_LONG, correction_id=_LONG)
RESULT_VERSIONS = _columns(**_VERSION_FIELDS, **_RESULT_FIELDS)
DECODED_VERSIONS = _columns(**_VERSION_FIELDS, **_DECODED_FIELDS)
PENDING_FINDINGS = _columns(
    pat_code=_LONG, row_id=_LONG, test_name=_STRING, verdict=_STRING
)
VISITS = _columns(
    pat_code=_LONG,
    started_at=_TIMESTAMP_NTZ,
    ended_at=_TIMESTAMP_NTZ,
    n_results=_LONG,
    abnormal_tests=ArrayType(_STRING),
    is_open=_BOOLEAN,
)
