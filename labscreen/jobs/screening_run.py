"""End-to-end screening job: stage the results, export the report, overwrite the decoded table."""

from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from labscreen.jobs.rules import Rules
from labscreen.jobs.staging import stage_results, stage_workbooks
from labscreen.sources.scratch import scratch_scope
from labscreen.sources.tables import LoadResult, Table
from labscreen.sources.versions import VersionStore
from labscreen.vocabulary import (
    REPORT_SHEET,
    RESULT_SHEET,
    DEFAULT_VOCABULARY,
    Vocabulary,
)


@dataclass(frozen=True)
class RunSummary:
    """Row counts and report location of a completed run."""

    staged: LoadResult
    decoded: LoadResult
    report_folder: str
    report_rows: int


@dataclass(frozen=True)
class ScreeningRun:
    """A screening job's rules and outputs. Supports any ``Table``, including database tables.

    Phases run sequentially and each commits its output atomically, so none reads partial output.
    An error aborts the run before later phases write.

    ``journal_path`` is a per-run directory that records completed phases. When restarted with the
    same directory, an interrupted run resumes from its first incomplete phase.
    """

    spark: SparkSession
    rules: Rules
    staging: Table
    decoded: Table
    report_path: str
    report_sheet: str = REPORT_SHEET
    spelling: Vocabulary = DEFAULT_VOCABULARY
    journal_path: str | None = None

    def from_workbooks(
        self,
        path: str,
        rejections: Table,
        sheet: str = RESULT_SHEET,
        strict: bool = False,
    ) -> RunSummary:
        """Run on an xlsx file or a directory of them, recording rejected files in ``rejections``.

        In ``strict`` mode, any rejected file raises an error and all other outputs stay unchanged.
        """
        return self._run(
            lambda: stage_workbooks(
                self.spark, path, self.staging, rejections, sheet, self.spelling, strict
            )
        )

    def from_rows(self, raw_df: DataFrame, quarantine: Table) -> RunSummary:
        """Run on a DataFrame of raw sheet rows, quarantining those that cannot be parsed."""
        return self._run(
            lambda: stage_results(raw_df, self.staging, quarantine, self.spelling)
        )

    def _run(self, stage_fn: Callable[[], LoadResult]) -> RunSummary:
        staged = self._once("stage", lambda: asdict(stage_fn()))
        report = self._once("report", self._report)
        decoded = self._once("persist", self._persist)
        return RunSummary(LoadResult(**staged), LoadResult(**decoded), **report)

    def _report(self) -> dict:
        export = self.rules.export_report(
            self.staging, self.report_path, self.report_sheet
        )
        return {"report_folder": export.folder, "report_rows": export.n_rows}

    def _persist(self) -> dict:
        return asdict(self.rules.refresh_decoded(self.staging, self.decoded))

    def _once(self, phase_name: str, phase_fn: Callable[[], dict]) -> dict:
        """Return a phase's result from the journal, or run the phase and record its result."""
        journal = (
            VersionStore(self.spark, self.journal_path) if self.journal_path else None
        )
        completed_phases = journal.current() if journal else {}
        if phase_name in completed_phases:
            return completed_phases[phase_name]
        with scratch_scope():
            result = phase_fn()
        if journal:
            journal.publish(
                {**completed_phases, phase_name: result}, after=completed_phases
            )
        return result
