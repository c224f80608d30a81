"""Multi-label licence classification of paragraphs by sparse logistic regression on word n-grams.

There is one binary classifier per family, so a paragraph may match several, and one for 'unknown':
text that grants a licence outside the known families. Each is calibrated on held-out paragraphs
(Platt scaling), so that its output is a probability. Training paragraphs are synthesised from
standard licence wording mixed with background text.
"""

import random
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np

from labscreen.llm import arrays
from labscreen.llm.licence_texts import (
    STOP_WORDS,
    GRANT_TEMPLATES,
    LICENCE_NAMES,
    NOTICES,
    NEGATIVE_SENTENCES,
    OTHER_LICENCE_NAMES,
    VERSION_SUFFIXES,
)
from labscreen.llm.words import TokenisedTexts

UNKNOWN = "unknown"
FAMILIES = sorted({*LICENCE_NAMES, *NOTICES})
CLASSES = [*FAMILIES, UNKNOWN]
N_EXAMPLES, N_HELD_OUT = 3000, 1000

_NGRAM_LENGTHS = (1, 2, 3)
_STEPS, _STEP_SIZE, _SHRINKAGE = 150, 0.2, 2e-5


@dataclass(frozen=True)
class LicenceClassifier:
    """A linear model with a sorted vocabulary of n-gram hashes and one row of weights per class."""

    grams: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def probabilities(self, paragraphs: Sequence[str]) -> np.ndarray:
        """Return probabilities with one row per paragraph and one column per ``CLASSES`` entry."""
        return _sigmoid(self.scores(paragraphs)).T

    def scores(self, paragraphs: Sequence[str]) -> np.ndarray:
        """Return logits with one row per class and one column per paragraph."""
        return _NgramFeatures(paragraphs, self.grams).times(self.weights) + self.biases


def train_classifier(
    background: Sequence[str] = (),
    seed: int = 0,
    n_examples: int = N_EXAMPLES,
    n_held_out: int = N_HELD_OUT,
) -> LicenceClassifier:
    """Fit on ``n_examples`` paragraphs, and calibrate on ``n_held_out`` others.

    ``background`` is non-licence text to mix with the generated notices.
    """
    paragraphs, labels = generate_examples(n_examples + n_held_out, background, seed)
    vocabulary = _build_vocabulary(
        generate_examples(n_examples, (), seed, mixed=False)[0]
    )
    features = _NgramFeatures(paragraphs[:n_examples], vocabulary)
    targets = labels[:, :n_examples]

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        weights = parameters[:, :-1]
        biases = parameters[:, -1:]
        errors = (_sigmoid(features.times(weights) + biases) - targets) / n_examples
        weight_gradient = features.summed(errors) + _SHRINKAGE * weights
        return np.hstack([weight_gradient, errors.sum(axis=1, keepdims=True)])

    initial_parameters = np.zeros((len(CLASSES), len(vocabulary) + 1))
    initial_parameters[:, -1] = -8
    fitted = _minimise_with_adam(compute_gradient, initial_parameters)
    uncalibrated = LicenceClassifier(vocabulary, fitted[:, :-1], fitted[:, -1:])
    scale, shift = _fit_calibration(
        uncalibrated.scores(paragraphs[n_examples:]), labels[:, n_examples:]
    )
    return replace(
        uncalibrated,
        weights=uncalibrated.weights * scale,
        biases=uncalibrated.biases * scale + shift,
    )


def generate_examples(
    n: int, background: Sequence[str], seed: int, mixed: bool = True
) -> tuple[list[str], np.ndarray]:
    """Generate synthetic paragraphs and a binary label matrix with one row per class.

    If ``mixed``, a paragraph may combine several notices and non-licence sentences. Otherwise it
    is a single notice or sentence.
    """
    rng = random.Random(seed)
    negative_pools = [NEGATIVE_SENTENCES, *([background] if background else [])]

    def generate_notice(label: str) -> str:
        names = LICENCE_NAMES.get(label)
        notices = NOTICES.get(label)
        if label == UNKNOWN:
            use_fake_name = mixed and rng.random() < 0.4
            names = (
                [f"x{rng.getrandbits(32)} License"]
                if use_fake_name
                else OTHER_LICENCE_NAMES
            )
        if notices and (not names or rng.random() < 0.3):
            return rng.choice(notices)
        name = rng.choice(names) + rng.choice(VERSION_SUFFIXES)
        name_only = label != UNKNOWN and rng.random() < 0.15
        return name if name_only else rng.choice(GRANT_TEMPLATES).format(name)

    paragraphs = []
    labels = np.zeros((len(CLASSES), n))
    for example_index in range(n):
        class_indices = rng.sample(
            range(len(CLASSES)), rng.choice([0, 1, 1, 1, 1 + mixed])
        )
        n_negatives = (not class_indices) + rng.choice([0, 0, 1, 2]) * mixed
        sentences = [
            generate_notice(CLASSES[class_index]) for class_index in class_indices
        ]
        sentences += [
            rng.choice(rng.choice(negative_pools)) for _ in range(n_negatives)
        ]
        rng.shuffle(sentences)
        paragraphs.append(". ".join(sentences))
        labels[class_indices, example_index] = 1
    return paragraphs, labels


class _NgramFeatures:
    """A sparse binary matrix of the vocabulary n-grams present in each paragraph."""

    def __init__(self, paragraphs: Sequence[str], vocabulary: np.ndarray):
        tokens = TokenisedTexts(paragraphs, folded=True)
        prefilter = arrays.HashPrefilter(vocabulary)
        flat_indices = []
        hashes = tokens.hashes()
        paragraph_indices = tokens.owners()
        for length in _NGRAM_LENGTHS:
            ngram_hashes = arrays.window_hashes(hashes, range(length))
            positions = prefilter.passing(ngram_hashes)
            positions = positions[
                paragraph_indices[positions]
                == paragraph_indices[positions + length - 1]
            ]
            found, columns = arrays.find(vocabulary, ngram_hashes[positions])
            flat_indices.append(
                paragraph_indices[positions[found]] * len(vocabulary) + columns
            )
        flat_indices = np.sort(np.concatenate(flat_indices))
        self._rows, self._columns = np.divmod(
            flat_indices[arrays.is_run_start(flat_indices)], len(vocabulary)
        )
        self._n_rows = len(paragraphs)
        self._n_columns = len(vocabulary)

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Sum each row of weights over each paragraph's n-grams (``weights @ X.T``)."""
        sums = [
            np.bincount(self._rows, row[self._columns], self._n_rows) for row in weights
        ]
        return np.array(sums)

    def summed(self, errors: np.ndarray) -> np.ndarray:
        """Sum each row of errors over the paragraphs containing each n-gram (``errors @ X``)."""
        sums = [
            np.bincount(self._columns, row[self._rows], self._n_columns)
            for row in errors
        ]
        return np.array(sums)


def _build_vocabulary(sentences: Sequence[str]) -> np.ndarray:
    """Return sorted n-gram hashes, dropping stop-word-only n-grams, which bias long paragraphs."""
    tokens = TokenisedTexts(sentences, folded=True)
    ngrams = []
    hashes = tokens.hashes()
    sentence_indices = tokens.owners()
    content_word_cumsum = arrays.lengths_to_offsets(
        ~np.isin(hashes, TokenisedTexts([STOP_WORDS], folded=True).hashes())
    )
    for length in _NGRAM_LENGTHS:
        ngram_hashes = arrays.window_hashes(hashes, range(length))
        in_one_sentence = (
            sentence_indices[: len(ngram_hashes)] == sentence_indices[length - 1 :]
        )
        ngrams.append(
            ngram_hashes[
                in_one_sentence
                & (content_word_cumsum[length:] > content_word_cumsum[:-length])
            ]
        )
    return np.unique(np.concatenate(ngrams))


def _fit_calibration(scores: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Fit Platt scaling on held-out scores and return the scale and shift for each class."""
    n_positives = labels.sum(axis=1, keepdims=True)
    targets = np.where(
        labels,
        (n_positives + 1) / (n_positives + 2),
        1 / (labels.shape[1] - n_positives + 2),
    )

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        errors = _sigmoid(scores * parameters[:, :1] + parameters[:, 1:]) - targets
        return np.stack([(errors * scores).mean(axis=1), errors.mean(axis=1)], axis=1)

    return np.hsplit(
        _minimise_with_adam(compute_gradient, np.tile([1.0, 0.0], (len(scores), 1))), 2
    )


def _minimise_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray], parameters: np.ndarray
) -> np.ndarray:
    """Run the Adam optimiser with a learning rate that decays to zero."""
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, _STEPS + 1):
        gradient = gradient_fn(parameters)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6)
        )
        parameters = (
            parameters - _STEP_SIZE * min(1, 3 * (1 - step / _STEPS)) * direction
        )
    return parameters


def _sigmoid(scores: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(scores / 2)
