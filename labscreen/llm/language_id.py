"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts up to a fixed order. A byte is encoded in the longest
context in which it was observed, after an escape from each longer one (method C, with exclusion of
the bytes that the longer context rules out). The model is static after training, so a text's code
length is exact and independent of other texts. The language with the shortest code is predicted.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    octet_length,
)

from labscreen.llm import arrays
from labscreen.llm.frames import doc_id, text_or_empty
from labscreen.llm.sampling import uniform
from labscreen.operators.columns import create_literal_df

UNDETERMINED = "und"
CONTEXT_ORDER = 4
DOCUMENTS_PER_LANGUAGE = 1000
MAX_NGRAMS = 1_000_000
MAX_LANGUAGES = 1000

_BYTE_VALUES = 256
_PIECE_BYTES = 1 << 20
_PREDICTION_DDL = "lang_pred string, score double, bits_per_byte double"


@dataclass(frozen=True)
class _ContextLayer:
    """The contexts of one order. Each n-gram packs a context and its next byte into an integer."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


class ContextTree:
    """A static PPM model of one language, built from its highest-order n-gram counts."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self._layers: list[_ContextLayer] = []
        parent_counts = parent_totals = None
        for depth in range(order + 1):
            layer_ngrams, inverse = np.unique(
                _last_bytes(ngrams, depth + 1), return_inverse=True
            )
            layer_counts = np.bincount(inverse, counts)
            context_starts, n_symbols = arrays.find_runs(layer_ngrams >> 8)
            totals = np.add.reduceat(layer_counts, context_starts) + n_symbols
            # Exclusion depends only on the context, so it is included in the escape cost.
            if depth:
                parent_indices = np.searchsorted(
                    self._layers[-1].grams, _last_bytes(layer_ngrams, depth)
                )
                excluded = np.add.reduceat(
                    parent_counts[parent_indices], context_starts
                )
                exclusion_bits = np.log2(
                    1 - excluded / parent_totals[parent_indices[context_starts]]
                )
            else:
                exclusion_bits = np.log2(_BYTE_VALUES - n_symbols)
            parent_counts = layer_counts
            parent_totals = np.repeat(totals, n_symbols)
            escape_bits = np.log2(totals / n_symbols) + exclusion_bits
            ngram_bits = np.log2(parent_totals / layer_counts)
            self._layers.append(
                _ContextLayer(
                    layer_ngrams,
                    ngram_bits,
                    layer_ngrams[context_starts] >> 8,
                    escape_bits,
                )
            )

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length of each n-gram's last byte, given the preceding bytes."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for depth, layer in reversed(list(enumerate(self._layers))):
            suffixes = _last_bytes(ngrams[pending], depth + 1)
            found, indices = arrays.find(layer.grams, suffixes)
            bits[pending[found]] += layer.gram_bits[indices]
            pending = pending[~found]
            needs_escape, indices = arrays.find(layer.contexts, suffixes[~found] >> 8)
            bits[pending[needs_escape]] += layer.escape_bits[indices]
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, sorted by language name."""

    trees: dict[str, ContextTree]
    order: int

    def code_lengths(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return code lengths in bits, shaped (texts, languages), and each text's byte count."""
        bits = np.zeros((len(texts), len(self.trees)))
        n_bytes = np.zeros(len(texts))
        for ngrams, sizes, text_indices in _iter_ngram_blocks(texts, self.order):
            encoded = pc.dictionary_encode(pa.array(ngrams))
            distinct = encoded.dictionary.to_numpy()
            codes = encoded.indices.to_numpy().astype(int)
            sort_order = np.argsort(distinct)
            costs = np.empty(len(distinct))
            for column, tree in enumerate(self.trees.values()):
                costs[sort_order] = tree.bits(distinct[sort_order])
                sums = np.add.reduceat(
                    costs[codes], arrays.lengths_to_offsets(sizes)[:-1]
                )
                np.add.at(bits[:, column], text_indices, sums)
            np.add.at(n_bytes, text_indices, sizes)
        return bits, n_bytes

    def verdict(self, text: Column) -> Column:
        """Predict the language as a struct of ``lang_pred``, ``score`` and ``bits_per_byte``."""
        return arrays.map_texts(self._judge, text, _PREDICTION_DDL)

    def _judge(self, texts: pa.Array) -> pa.StructArray:
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        bits_per_byte = np.full(len(texts), np.nan)
        has_letters = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        if self.trees:
            rows = np.flatnonzero(has_letters.to_numpy(zero_copy_only=False))
            bits, n_bytes = self.code_lengths(texts.filter(has_letters).to_pylist())
            min_bits = bits.min(axis=1)
            languages[rows] = np.array(list(self.trees), object)[bits.argmin(axis=1)]
            scores[rows] = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
            bits_per_byte[rows] = min_bits / n_bytes
        columns = [
            pa.array(languages, pa.string()),
            scores,
            pa.array(bits_per_byte, from_pandas=True),
        ]
        return pa.StructArray.from_arrays(
            columns, ["lang_pred", "score", "bits_per_byte"]
        )


def train_language_model(
    labelled_docs: DataFrame,
    order: int = CONTEXT_ORDER,
    documents_per_language: int = DOCUMENTS_PER_LANGUAGE,
    max_grams: int = MAX_NGRAMS,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageModel:
    """Train a model on the rows with a non-null ``lang`` and a non-empty ``text``.

    Training uses a deterministic sample of about ``documents_per_language`` full texts per
    language. Only the top ``max_grams`` highest-order n-grams, ranked by relative frequency within
    their language, are kept, which bounds the size of the model sent to each task. Raises
    ``ValueError`` if there are more than ``max_languages`` languages.
    """
    if not 0 <= order <= 6:
        raise ValueError("The order is 0 to 6 bytes")
    examples = labelled_docs.select(
        col("lang").cast("string").alias("lang"),
        text_or_empty().alias("text"),
        uniform(doc_id(), text_or_empty()).alias("ticket"),
    ).where(col("lang").isNotNull() & (col("text") != ""))
    sample_fraction = least(lit(1.0), documents_per_language / count("text"))
    thresholds = examples.groupBy("lang").agg(
        greatest(sample_fraction, F.min("ticket")).alias("last_ticket"),
        (sample_fraction * F.sum(octet_length("text"))).alias("n_bytes"),
    )
    language_rows = thresholds.take(max_languages + 1)
    if len(language_rows) > max_languages:
        raise ValueError(f"There are more than max_languages={max_languages} languages")

    thresholds = broadcast(
        create_literal_df(labelled_docs.sparkSession, language_rows, thresholds.schema)
    )
    counts = (
        examples.join(thresholds, "lang")
        .where(col("ticket") <= col("last_ticket"))
        .mapInArrow(partial(_count_ngrams, order), "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .join(thresholds, "lang")
        .orderBy(desc(col("n") / col("n_bytes")), "lang", "gram")
        .limit(max_grams)
    )
    table = counts.select("lang", "gram", "n").toArrow()
    trees = {}
    for language in sorted(pc.unique(table["lang"]).to_pylist()):
        language_counts = table.filter(pc.equal(table["lang"], language))
        trees[language] = ContextTree(
            language_counts["gram"].to_numpy(), language_counts["n"].to_numpy(), order
        )
    return LanguageModel(trees, order)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``bits_per_byte`` for each row.

    Predictions depend only on the text. The score is the posterior probability of the predicted
    language under a uniform prior. Ties resolve to the language name that sorts first. A text that
    is null or has no letters gets 'und' with score 0, as does every text if the model has no
    languages. Ids may be null or duplicated.
    """
    prediction = model.verdict(text_or_empty()).alias("verdict")
    return docs.select(doc_id(), prediction).select("doc_id", "verdict.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.65,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Keep the rows whose text is in one of ``languages``, by default any language in the model.

    A text is rejected if it is 'und', if its score is below ``min_score``, or if even
    the best model cannot compress it, which indicates an unknown script. A model with no
    languages rejects only texts without letters. No shuffle is required.
    """
    if not model.trees:
        return docs.where(text_or_empty().rlike(r"\p{L}"))
    prediction = model.verdict(text_or_empty())
    return docs.where(
        prediction["lang_pred"].isin(
            list(model.trees if languages is None else languages)
        )
        & (prediction["score"] >= min_score)
        & (prediction["bits_per_byte"] <= max_bits_per_byte)
    )


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], language)).to_pylist()
            blocks = (ngrams for ngrams, _, _ in _iter_ngram_blocks(texts, order))
            for ngrams, counts in arrays.preaggregate_counts(
                np.unique(b, return_counts=True) for b in blocks
            ):
                languages = pa.repeat(language, len(ngrams))
                yield pa.record_batch({"lang": languages, "gram": ngrams, "n": counts})


def _iter_ngram_blocks(
    texts: Sequence[str], order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield one n-gram per byte of the lower-cased texts, in blocks of bounded size.

    Texts are left-padded with spaces as initial context and split into segments. Each block is a
    tuple of the n-grams, the segment sizes and the index of each segment's source text.
    """
    segments, text_indices = [], []
    for text_index, text in enumerate(texts):
        padded = b" " * order + text.lower().encode()
        for start in range(0, len(padded) - order, _PIECE_BYTES):
            segments.append(padded[start : start + _PIECE_BYTES + order])
            text_indices.append(text_index)
    sizes = np.array([len(segment) - order for segment in segments], np.int64)
    for block in arrays.slice_by_size(sizes, arrays.CHUNK_BYTES):
        buffer = bytes(7) + b"".join(segments[block])
        windows = np.ndarray(len(buffer) - 7, ">i8", buffer, strides=1).astype(np.int64)
        should_encode = np.ones(len(windows), bool)
        should_encode[
            arrays.lengths_to_offsets(sizes[block] + order)[:-1, None]
            + np.arange(order)
        ] = False
        yield _last_bytes(windows[should_encode], order + 1), sizes[block], np.array(
            text_indices[block]
        )


def _last_bytes(ngrams: np.ndarray, n: int) -> np.ndarray:
    return ngrams & (_BYTE_VALUES**n - 1)
