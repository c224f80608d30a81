"""Staging table loaders, which differ in how they handle unparseable cells."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from labscreen.errors import RejectedWorkbookError, RejectedCellError
from labscreen.operators import cleaning
from labscreen.operators.sizes import fits_broadcast, materialize_if_large
from labscreen.operators.skew import lookup_join
from labscreen.operators.workbooks import get_loadable_rows, get_rejected_workbooks
from labscreen.sources.folders import FileListing
from labscreen.sources.scratch import materialize, materialize_with_count
from labscreen.sources.tables import LoadResult, ParquetTable, Table, log_load_result
from labscreen.sources.xlsx_reader import list_workbooks, scan_workbooks
from labscreen.vocabulary import RESULT_SHEET, DEFAULT_VOCABULARY, Vocabulary


def stage_results(
    raw_df: DataFrame,
    staging: Table,
    quarantine: Table,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> LoadResult:
    """Overwrite the staging table with valid rows and the quarantine table with rejected rows.

    The input is scanned once per output, which is cheaper than caching it.
    """
    validated_df = cleaning.validate_results(raw_df, vocabulary)
    quarantine.replace(cleaning.get_rejected_rows(validated_df))
    return staging.replace(cleaning.get_accepted_rows(validated_df))


def stage_strictly(
    raw_df: DataFrame, staging: Table, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> LoadResult:
    """Overwrite the staging table. Any invalid cell raises ``RejectedCellError`` before writing."""
    rejected = cleaning.get_rejected_cells(
        cleaning.validate_results(raw_df, vocabulary)
    ).first()
    if rejected is not None:
        location_cols = [
            name for name in ("source_file", "sheet_row", "row_id") if name in rejected
        ]
        location = "".join(f", {name} {rejected[name]}" for name in location_cols)
        raise RejectedCellError(
            f"{rejected.column_name} {rejected.cell!r} is {rejected.reason}{location}"
        )
    return staging.replace(cleaning.clean_results_strict(raw_df, vocabulary))


def validate_workbooks(
    workbooks: DataFrame | FileListing, sheet: str, vocabulary: Vocabulary
) -> DataFrame:
    """Parse and validate every workbook cell once, materializing the result for reuse."""
    raw_df = scan_workbooks(workbooks, sheet, missing=vocabulary.missing)
    return materialize(cleaning.validate_results(raw_df, vocabulary))


def stage_workbooks(
    spark: SparkSession,
    path: str,
    staging: Table,
    rejections: Table,
    sheet: str = RESULT_SHEET,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
    strict: bool = False,
) -> LoadResult:
    """Overwrite the staging table with rows from an xlsx file or a directory of them.

    A file that is unreadable or has any invalid cell is rejected entirely and recorded with the
    reason in ``rejections``. All cells are validated before the staging table is modified. In
    ``strict`` mode, the load raises if any file is rejected or no files are found.
    """
    validated_df = validate_workbooks(list_workbooks(spark, path), sheet, vocabulary)
    if strict and validated_df.isEmpty():
        raise FileNotFoundError(f"There is no xlsx file at {path}")
    n_rejected = rejections.replace(get_rejected_workbooks(validated_df)).inserted
    if strict and n_rejected:
        source_file, detail = rejections.read().select("source_file", "detail").first()
        raise RejectedWorkbookError(
            f"{n_rejected} refused, such as {source_file}: {detail}"
        )
    return staging.replace(get_loadable_rows(validated_df, rejections.read()))


def stage_new_files(
    raw_df: DataFrame,
    staging: ParquetTable,
    quarantine: ParquetTable,
    ledger: ParquetTable,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> LoadResult:
    """Append rows from each ``source_file`` not yet in the ledger, under the next ``load_no``.

    The ledger is committed last, so a retry of an interrupted load reuses its load number and
    overwrites its partial output. ``raw_df`` is scanned more than once, so it must not pick up new
    files between scans; a DataFrame read from a directory never does.
    """
    load_no = _get_last_load_no(ledger) + 1
    part = f"load-{load_no}"
    loaded_files_df = ledger.read().select("source_file")
    unseen_files_df = (
        raw_df.select("source_file")
        .distinct()
        .join(loaded_files_df, "source_file", "anti")
    )
    new_files_df, n_new_files = materialize_with_count(unseen_files_df)
    if n_new_files or part in staging.parts() | quarantine.parts():
        batch_df = _filter_to_new_files(
            raw_df, new_files_df, loaded_files_df
        ).withColumn("load_no", lit(load_no))
        validated_df = cleaning.validate_results(batch_df, vocabulary)
        quarantine.append(cleaning.get_rejected_rows(validated_df), part)
        result = staging.append(cleaning.get_accepted_rows(validated_df), part)
    else:
        result = log_load_result(staging.path, 0, 0)
    ledger.append(new_files_df.withColumn("load_no", lit(load_no)), part)
    return result


def _get_last_load_no(ledger: ParquetTable) -> int:
    """Return the greater of the ledger's maximum ``load_no`` and its part count.

    Both are needed: an empty load adds a part but no rows, while compaction preserves only rows.
    """
    [max_load_no] = ledger.read().agg(F.max("load_no")).first()
    return max(max_load_no or 0, len(ledger.parts()))


def _filter_to_new_files(
    raw_df: DataFrame, new_files_df: DataFrame, loaded_files_df: DataFrame
) -> DataFrame:
    """Return rows from new files, joining against the file list expected to be smaller.

    Anti-join the ledger while it fits in a broadcast; in later loads, semi-join the new files.
    """
    if fits_broadcast(loaded_files_df):
        return lookup_join(raw_df, loaded_files_df, "source_file", "anti")
    return materialize_if_large(
        lookup_join(raw_df, new_files_df, "source_file", "semi")
    )
