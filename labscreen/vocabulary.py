"""String constants used in result sheets and reports."""

from dataclasses import dataclass

# Name of the results sheet and the accepted header aliases for each column.
RESULT_SHEET = "hard"
RESULT_HEADERS = {
    "pat_code": ("Код пациента", "PAT_CODE"),
    "an_code": ("Анализ", "AN_CODE"),
    "val": ("Значение", "VAL"),
}

# Default sheet and file names for exported workbooks.
REPORT_SHEET = "report"
REPORT_FILE = "report.xlsx"

# Laboratory spellings of qualitative test outcomes, and the flags they are normalized to.
NEGATIVE_WORDS = ("Отриц.", "Отр", "-")
POSITIVE_WORDS = ("Положительно", "Положит.", "+")
NEGATIVE_FLAG = "N"
POSITIVE_FLAG = "Y"

# Verdict labels shown in reports, and the label for results without a verdict.
HIGH = "Повышен"
LOW = "Понижен"
POSITIVE = "Положительный"
VERDICTS = (HIGH, LOW, POSITIVE)
NO_VERDICT = "none"

# Cell values treated as null; matches the default NA values in pandas.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


@dataclass(frozen=True)
class Vocabulary:
    """A sender's tokens for qualitative outcomes and missing values.

    Each token must match the entire cell, including case and whitespace.
    """

    negative: tuple[str, ...] = NEGATIVE_WORDS
    positive: tuple[str, ...] = POSITIVE_WORDS
    missing: tuple[str, ...] = MISSING_MARKERS

    def __post_init__(self):
        if ambiguous := set(self.words) & set(self.missing):
            raise ValueError(
                f"{sorted(ambiguous)} cannot mean both an outcome and a missing value"
            )

    @property
    def words(self) -> tuple[str, ...]:
        """All spellings of a qualitative outcome."""
        return self.negative + self.positive


DEFAULT_VOCABULARY = Vocabulary()
