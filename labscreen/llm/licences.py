"""Licence notice detection using a trained classifier, confirmed by template matching.

Every paragraph is classified within its document's partition, so there is no shuffle. A predicted
family is accepted only if the paragraph is also similar to one of that family's templates. Text
that is classified as a licence but not confirmed is reported as 'unknown' for manual review.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    array_sort,
    col,
    concat,
    get,
    length,
    pmod,
    size,
    split,
)
from pyspark.sql.pandas.types import from_arrow_schema

from labscreen.llm import arrays, licence_texts
from labscreen.llm.frames import select_id_and_text
from labscreen.llm.licence_classifier import (
    CLASSES,
    FAMILIES,
    UNKNOWN,
    LicenceClassifier,
)
from labscreen.llm.sampling import uniform

BACKGROUND_PARAGRAPHS = 1000

_BACKGROUND_CHARACTERS = 1000
_LEGAL_TERMS_PATTERN = (
    r"(?i)li[cz]en|copyright|right|recht|droit|derecho|permi|domain|gpl|\bcc|reproduc"
)
# A line break ends a paragraph, unless it wraps a sentence that continues in lower case.
_PARAGRAPH_BREAK_PATTERN = re.compile(r"\n(?:(?<=[.!?\n]\n)|(?![ \t]*[a-z]))")
_WORD_PATTERN = re.compile(r"[^\W_]+")
_FINDING_TYPE = pa.struct(
    [
        ("family", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("probability", pa.float64()),
        ("similarity", pa.float64()),
    ]
)
_SCAN_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("findings", pa.list_(_FINDING_TYPE))]
)


def sample_background_paragraphs(
    docs: DataFrame, n: int = BACKGROUND_PARAGRAPHS
) -> list[str]:
    """Deterministically sample up to ``n`` short lines without legal terms as training negatives."""
    sample_key = uniform(col("doc_id"))
    lines = split("text", "\n")
    line = get(lines, pmod(F.hash("doc_id"), size(lines))).alias("line")
    sampled_lines = (
        select_id_and_text(docs)
        .where(sample_key * docs.count() < 2 * n)
        .select(sample_key.alias("ticket"), line)
        .where(
            (length("line") <= _BACKGROUND_CHARACTERS)
            & ~col("line").rlike(_LEGAL_TERMS_PATTERN)
        )
    )
    return [row.line for row in sampled_lines.orderBy("ticket", "line").take(n)]


def scan_licences(
    docs: DataFrame,
    classifier: LicenceClassifier,
    min_probability: float = 0.5,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Return ``doc_id``, ``main_licence``, sorted ``licences`` and ``findings`` for each row.

    The main licence is the first one found, because a licence names itself before citing others.
    It is 'proprietary' only if no other is found, as many open licences also start with "all
    rights reserved".

    A finding has a family, the start and end offsets of its paragraph in code points, the
    classifier's probability, and the fraction of the closest template's bigrams in the paragraph.

    A null or empty text has no findings and a null main licence, and long texts are not truncated.
    Rows are processed independently, so ids may be null or duplicated.
    """
    templates = {
        family: [
            _extract_unigrams_and_bigrams(text)
            for source in (licence_texts.LICENCE_NAMES, licence_texts.NOTICES)
            for text in source.get(family, [])
        ]
        for family in FAMILIES
    }
    scanner = _LicenceScanner(classifier, templates, min_probability, min_similarity)
    scanned = select_id_and_text(docs).mapInArrow(
        scanner.scan, from_arrow_schema(_SCAN_SCHEMA)
    )
    families = array_distinct("findings.family")
    main_licence = get(concat(array_remove(families, "proprietary"), families), 0)
    licences = array_sort(families).alias("licences")
    return scanned.select(
        "doc_id", main_licence.alias("main_licence"), licences, "findings"
    )


@dataclass(frozen=True)
class _LicenceScanner:
    classifier: LicenceClassifier
    templates: dict[str, list[tuple[set, set]]]
    min_probability: float
    min_similarity: float

    def scan(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the licence findings for the documents in a partition."""
        for chunk in arrays.split_batches(batches):
            split_docs = [
                _PARAGRAPH_BREAK_PATTERN.split(text)
                for text in chunk["text"].to_pylist()
            ]
            paragraphs = [paragraph for doc in split_docs for paragraph in doc]
            doc_offsets = arrays.lengths_to_offsets([len(doc) for doc in split_docs])
            char_offsets = arrays.lengths_to_offsets(
                [len(paragraph) + 1 for paragraph in paragraphs]
            )
            probabilities, findings = self.classifier.probabilities(paragraphs), [
                [] for _ in split_docs
            ]
            for index in np.flatnonzero(
                probabilities.max(axis=1) >= self.min_probability
            ):
                doc_index = np.searchsorted(doc_offsets, index, "right") - 1
                start = char_offsets[index] - char_offsets[doc_offsets[doc_index]]
                findings[doc_index] += [
                    (family, start, start + len(paragraphs[index]), *scores)
                    for family, *scores in self._confirm(
                        paragraphs[index], probabilities[index]
                    )
                ]
            yield pa.record_batch([chunk["doc_id"], findings], schema=_SCAN_SCHEMA)

    def _confirm(
        self, paragraph: str, probabilities: np.ndarray
    ) -> list[tuple[str, float, float]]:
        unigrams, bigrams = _extract_unigrams_and_bigrams(paragraph)

        def compute_similarity(family: str) -> float:
            containment_scores = (
                (
                    len(template_bigrams & bigrams) / len(template_bigrams)
                    if template_bigrams
                    else float(template_unigrams <= unigrams)
                )
                for template_unigrams, template_bigrams in self.templates.get(
                    family, []
                )
            )
            return max(containment_scores, default=0.0)

        candidates = [
            (family, probability, compute_similarity(family))
            for family, probability in zip(CLASSES, probabilities, strict=True)
            if probability >= self.min_probability
        ]
        confirmed = [
            finding for finding in candidates if finding[2] >= self.min_similarity
        ]
        return confirmed or [(UNKNOWN, *max(finding[1:] for finding in candidates))]


def _extract_unigrams_and_bigrams(text: str) -> tuple[set, set]:
    words = _WORD_PATTERN.findall(text.lower())
    return set(words), set(pairwise(words))
