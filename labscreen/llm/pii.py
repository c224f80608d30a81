"""Information-theoretic sanitisation: redact identifiers and the terms that disclose them.

Masking an address does not help if the surname next to it occurs nowhere else. Every identifier is
therefore a protected entity e, and a term t discloses it if their pointwise mutual information
(PMI) in the corpus is at least 1 / alpha of the entity's information content (Sánchez and Batet,
"C-sanitized", 2016):

    log(p(e, t) / (p(e) p(t)))  >=  -log(p(e)) / alpha

Probabilities are fractions of all documents, and t co-occurs with e when it is in e's context
window. In documents where they co-occur, every occurrence of a disclosing term is generalised to
its prefix, or removed if the prefix also discloses. Documents without identifiers are counted but
never modified.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, log, xxhash64
from xxhash import xxh64_intdigest

from labscreen.llm import arrays
from labscreen.llm.frames import select_id_and_text
from labscreen.llm.identifiers import (
    PREFILTER_PATTERN,
    normalise_identifier,
    find_identifiers,
)
from labscreen.llm.words import TokenisedTexts
from labscreen.operators.groups import n_rows
from labscreen.operators.skew import lookup_join
from labscreen.sources.scratch import materialize

GENERALISED, REMOVED = "generalised", "removed"

_SPANS_DDL = "array<struct<kind: string, start: long, end: long>>"
_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)
# Sentinel term paired with every entity, so its pair count is the entity's document frequency.
_ANY_TERM = 0


@dataclass(frozen=True)
class DisclosureRule:
    """Settings that determine when a term discloses an entity.

    With ``alpha`` 1, a term must identify the entity with certainty; higher values redact more.
    The term must occur within ``context_words`` of the entity in at least ``min_documents``
    documents, because a single co-occurrence is not evidence for a rare word. A generalised term
    keeps its first ``stem_characters`` characters.
    """

    alpha: float = 1.1
    context_words: int = 10
    min_documents: int = 2
    stem_characters: int = 2


DEFAULT_RULE = DisclosureRule()


def sanitise(docs: DataFrame, rule: DisclosureRule = DEFAULT_RULE) -> DataFrame:
    """Return each row's ``doc_id``, sanitised ``text`` and redacted ``spans``.

    Span offsets are in code points. Identifiers come first, ordered by kind and start, followed by
    the 'generalised' and then the 'removed' terms. Each identifier is replaced by its kind in
    brackets, such as [EMAIL].

    Null text is treated as empty, and long texts are scanned in full. Ids may be null or
    duplicated, and every row counts as a document. The disclosure threshold is inclusive.
    """
    texts = select_id_and_text(docs)
    matches_prefilter = col("text").rlike(PREFILTER_PATTERN)
    candidates = materialize(
        texts.filter(matches_prefilter).withColumn("key", xxhash64("doc_id", "text"))
    )
    tasks = _SanitiserTasks(rule)
    cooccurrences = materialize(
        candidates.mapInArrow(tasks.meetings, "key long, entity long, term long")
    )
    term_counts = texts.select("text").mapInArrow(
        tasks.term_counts, "term long, n long"
    )
    disclosing_pairs = materialize(
        _find_disclosing_pairs(cooccurrences, term_counts, docs.count(), rule)
    )
    terms_by_doc = (
        lookup_join(cooccurrences, disclosing_pairs, ["entity", "term"], "semi")
        .groupBy("key")
        .agg(collect_set("term").alias("terms"))
    )
    redacted = lookup_join(
        candidates, materialize(terms_by_doc), "key", "left"
    ).mapInArrow(tasks.sanitised, f"doc_id long, text string, spans {_SPANS_DDL}")
    return redacted.union(
        texts.filter(~matches_prefilter).withColumn("spans", array().cast(_SPANS_DDL))
    )


def _find_disclosing_pairs(
    cooccurrences: DataFrame, term_counts: DataFrame, n_docs: int, rule: DisclosureRule
) -> DataFrame:
    pair_counts = materialize(
        cooccurrences.groupBy("entity", "term")
        .agg(n_rows("n_both"))
        .filter(col("n_both") >= rule.min_documents)
    )
    entity_totals = pair_counts.filter(col("term") == _ANY_TERM).selectExpr(
        "entity", "n_both AS n_entity"
    )
    term_totals = term_counts.groupBy("term").agg(F.sum("n").alias("n_term"))
    pair_stats = lookup_join(
        lookup_join(pair_counts, entity_totals, "entity", bounded_by=pair_counts),
        term_totals,
        "term",
    )
    information_content = log(n_docs / col("n_entity"))
    pmi = log(col("n_both") / col("n_term")) + information_content
    return pair_stats.filter(
        (information_content > 0) & (pmi >= information_content / rule.alpha)
    ).select("entity", "term")


@dataclass(frozen=True)
class _SanitiserTasks:
    """Executor-side ``mapInArrow`` functions. A word and its stem are hashed as separate terms."""

    rule: DisclosureRule

    def term_counts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each term's document frequency within the partition."""

        def count_per_chunk() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for chunk in arrays.split_batches(batches):
                words = TokenisedTexts(chunk["text"].to_pylist(), folded=True)
                for terms in self._terms(words):
                    encoded = pc.dictionary_encode(pa.array(terms))
                    term_doc_keys = np.sort(
                        encoded.indices.to_numpy().astype(int) << 32 | words.owners()
                    )
                    counts = np.bincount(
                        term_doc_keys[arrays.is_run_start(term_doc_keys)] >> 32
                    )
                    yield encoded.dictionary.to_numpy(), counts

        for terms, counts in arrays.preaggregate_counts(count_per_chunk()):
            yield pa.record_batch({"term": terms, "n": counts})

    def meetings(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each document's distinct (entity, term) co-occurrences in the context window."""
        context_words = self.rule.context_words
        for chunk in arrays.split_batches(batches):
            keys, entities, terms = [], [], []
            for key, doc in zip(
                chunk["key"].to_pylist(), self._read(chunk), strict=True
            ):
                terms_by_entity: dict[int, set[int]] = {}
                for kind, start, end in doc.identifiers:
                    entity = (
                        xxh64_intdigest(normalise_identifier(kind, doc.text[start:end]))
                        - 2**63
                    )
                    next_word_idx = int(np.searchsorted(doc.starts, start))
                    context = doc.terms[
                        :,
                        max(0, next_word_idx - context_words) : next_word_idx
                        + context_words,
                    ]
                    terms_by_entity.setdefault(entity, {_ANY_TERM}).update(
                        context.ravel().tolist()
                    )
                for entity, entity_terms in terms_by_entity.items():
                    keys += [key] * len(entity_terms)
                    entities += [entity] * len(entity_terms)
                    terms += entity_terms
            columns = [
                pa.array(values, pa.int64()) for values in (keys, entities, terms)
            ]
            yield pa.record_batch(columns, names=["key", "entity", "term"])

    def sanitised(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Redact each document's identifiers and all occurrences of its disclosing terms."""
        for chunk in arrays.split_batches(batches):
            texts, all_spans = [], []
            for terms, doc in zip(
                chunk["terms"].to_pylist(), self._read(chunk), strict=True
            ):
                term_spans = (
                    doc.uses_of(terms, self.rule.stem_characters) if terms else []
                )
                all_spans.append(doc.identifiers + term_spans)
                texts.append(self._hide(doc.text, all_spans[-1]))
            columns = [
                chunk["doc_id"],
                pa.array(texts, pa.string()),
                pa.array(all_spans, _SPANS_TYPE),
            ]
            yield pa.record_batch(columns, names=["doc_id", "text", "spans"])

    def _terms(self, words: TokenisedTexts) -> np.ndarray:
        stems = arrays.splitmix64(words.hashes(self.rule.stem_characters))
        return np.stack([words.hashes(), stems]).view(np.int64)

    def _read(self, chunk: pa.RecordBatch) -> Iterator["_Text"]:
        texts = chunk["text"].to_pylist()
        words = TokenisedTexts(texts, folded=True)
        terms, (all_starts, all_ends) = self._terms(words), words.spans()
        for row, text in enumerate(texts):
            identifiers = find_identifiers(text)
            word_range = words.of(row)
            starts = all_starts[word_range]
            ends = all_ends[word_range]
            keep_mask = np.ones(len(starts), bool)
            for _, start, end in identifiers:
                keep_mask[
                    np.searchsorted(ends, start, "right") : np.searchsorted(starts, end)
                ] = False
            yield _Text(
                text,
                identifiers,
                starts[keep_mask],
                ends[keep_mask],
                terms[:, word_range][:, keep_mask],
            )

    def _hide(self, text: str, spans: list[tuple[str, int, int]]) -> str:
        parts, cursor = [], 0
        for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
            if start >= cursor:
                stem = text[start : start + self.rule.stem_characters]
                replacement = f"{stem}*" if kind == GENERALISED else f"[{kind.upper()}]"
                parts += text[cursor:start], replacement
            cursor = max(cursor, end)
        return "".join(parts) + text[cursor:]


@dataclass(frozen=True)
class _Text:
    """A parsed text with its identifiers and the spans and hashes of its remaining words.

    ``terms`` has two rows: word hashes and stem hashes.
    """

    text: str
    identifiers: list[tuple[str, int, int]]
    starts: np.ndarray
    ends: np.ndarray
    terms: np.ndarray

    def uses_of(
        self, disclosing_terms: list[int], stem_characters: int
    ) -> list[tuple[str, int, int]]:
        """Return disclosing word spans: removed if the stem also discloses, else generalised."""
        word_discloses, stem_discloses = np.isin(self.terms, disclosing_terms)
        stem_discloses |= self.ends - self.starts <= stem_characters
        return [
            (kind, int(self.starts[idx]), int(self.ends[idx]))
            for kind, mask in (
                (GENERALISED, word_discloses & ~stem_discloses),
                (REMOVED, word_discloses & stem_discloses),
            )
            for idx in np.flatnonzero(mask)
        ]
