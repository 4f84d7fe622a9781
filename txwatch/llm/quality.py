"""Document quality scoring with a conditional random field (CRF) that labels each line good or bad."""

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txwatch.llm.batches import map_texts, measure_text
from txwatch.llm.corpus import sample_labelled_documents
from txwatch.llm.crf import ChainField, to_singleton_chains
from txwatch.llm.ragged import Ragged
from txwatch.llm.words import Words, to_code_points
from txwatch.workspace import short_lived

_CHAR_CLASSES = _LOWER, _UPPER, _DIGIT, _SPACE, _STOP, _SIGN = range(6)
_PUNCTUATION_CHARS = ".,;:?'\"。、，"
_N_FEATURES = len(_CHAR_CLASSES) + 7


@dataclass(frozen=True)
class Lines:
    """Non-blank lines of a batch of texts: a feature sequence per text, plus line lengths and line numbers."""

    features: Ragged
    lengths: np.ndarray
    numbers: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray) -> "Lines":
        split = pc.split_pattern(texts, "\n")
        lines = pc.utf8_trim_whitespace(split.flatten())
        lengths = Ragged.from_lengths(
            np.asarray(pc.utf8_length(lines)), np.asarray(split.value_lengths())
        )
        has_text = lengths.values > 0
        nonblank = lengths.where(has_text)
        return cls(
            nonblank.with_values(_extract_line_features(lines.filter(has_text))),
            nonblank.values,
            lengths.places[has_text],
        )

    def weighted_means(self, values: np.ndarray) -> np.ndarray:
        """Return the length-weighted mean of the per-line values for each text, or 0 if it has no lines."""
        text_indices = self.features.owners
        n_texts = len(self.features)
        char_counts = np.bincount(text_indices, self.lengths, n_texts)
        return np.bincount(text_indices, values * self.lengths, n_texts) / np.maximum(
            char_counts, 1
        )


@dataclass(frozen=True)
class QualityModel:
    """A line-level CRF and a logistic calibration model that maps a text's ``good_share`` to a probability."""

    field: ChainField
    calibration: ChainField

    def measure(self, texts: pa.StringArray) -> tuple:
        lines = Lines.of(texts)
        good_probs = self.field.marginals(lines.features)
        good_shares = lines.weighted_means(good_probs)
        bad_lines = lines.features.with_values(lines.numbers).where(good_probs < 0.5)
        return (
            self.calibration.marginals(_calibration_inputs(good_shares)),
            good_shares,
            bad_lines.to_arrow(),
        )


@short_lived()
def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_documents: int = 5_000, max_lines: int = 200
) -> QualityModel:
    """Train on a sample of ``max_documents`` labelled by ``labels.quality``, excluding any over ``max_lines`` lines.

    Labels are per document, but bad documents also contain good lines. A first pass therefore gives each line
    its document's label and classifies lines independently. Lines predicted good despite a bad label are
    relabelled, and the CRF is fitted to the result. With no labels, every text scores 0.5.
    """
    sample = sample_labelled_documents(docs, labels, "quality", max_documents)
    sample = sample.where(F.regexp_count("text", F.lit("\n")) < max_lines)
    schema = "doc_id long, label boolean, features array<float>, lengths array<int>"
    table = map_texts(sample, _build_training_rows, schema).toArrow().sort_by("doc_id")
    lengths = Ragged.from_arrow(table["lengths"])
    features = (
        Ragged.from_arrow(table["features"])
        .values.reshape(-1, _N_FEATURES)
        .astype(float)
    )
    lines = Lines(lengths.with_values(features), lengths.values, lengths.places)
    doc_labels = np.asarray(table["label"], bool)

    weak_labels = doc_labels[lengths.owners]
    singleton_chains = to_singleton_chains(features)
    predicted_good = (
        ChainField.fit(singleton_chains, weak_labels).marginals(singleton_chains) > 0.5
    )
    crf = ChainField.fit(lines.features, weak_labels | predicted_good)
    good_shares = lines.weighted_means(crf.marginals(lines.features))
    return QualityModel(
        crf, ChainField.fit(_calibration_inputs(good_shares), doc_labels, penalty=0.01)
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, ``score``, ``good_share`` and ``bad_lines`` for every input row, without deduplicating.

    ``good_share`` is the length-weighted mean probability that a line is good (0 for empty or blank text), and
    ``score`` is its calibrated value. ``bad_lines`` holds the zero-based indices of the lines labelled bad.
    """
    prediction = measure_text(
        docs.sparkSession,
        model.measure,
        "score double, good_share double, bad_lines array<int>",
    )
    return docs.select("doc_id", prediction.alias("found")).select("doc_id", "found.*")


def _build_training_rows(batch: pa.RecordBatch) -> tuple:
    lines = Lines.of(batch["text"])
    features = Ragged(
        lines.features.values.ravel(), lines.features.offsets * _N_FEATURES
    )
    return (
        batch["doc_id"],
        batch["label"],
        features.to_arrow(),
        lines.features.with_values(lines.lengths).to_arrow(),
    )


def _calibration_inputs(good_shares: np.ndarray) -> Ragged:
    return to_singleton_chains(
        np.column_stack([np.ones(len(good_shares)), good_shares - 0.5])
    )


def _extract_line_features(lines: pa.StringArray) -> np.ndarray:
    """Compute bias, character class, length, repetition and sentence boundary features. Lines must be non-blank."""
    code_points = to_code_points(lines)
    words = Words.split(lines)
    char_classes = _classify_code_points(code_points.values)
    class_counts = np.bincount(
        code_points.owners * len(_CHAR_CLASSES) + char_classes,
        minlength=len(lines) * len(_CHAR_CLASSES),
    )
    n_words = np.maximum(words.codes.lengths, 1)
    line_word_keys = words.codes.owners * len(words.vocabulary) + words.codes.values

    def adjacent_duplicate_ratio(keys: np.ndarray) -> np.ndarray:
        return words.codes.with_values(np.diff(keys, prepend=-1) == 0).sums() / n_words

    columns = [
        np.ones(len(lines)),
        4
        * np.sqrt(
            class_counts.reshape(-1, len(_CHAR_CLASSES)) / code_points.lengths[:, None]
        ),
        np.log(n_words) - 3,
        np.log(code_points.lengths / n_words) - 2,
        4 * adjacent_duplicate_ratio(line_word_keys),
        4 * adjacent_duplicate_ratio(np.sort(line_word_keys)),
        char_classes[code_points.offsets[:-1]] == _UPPER,
        char_classes[code_points.offsets[1:] - 1] == _STOP,
    ]
    return np.column_stack([column.astype(np.float32) for column in columns])


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    lookup = np.zeros(sys.maxunicode + 1, np.uint8)
    distinct = np.flatnonzero(np.bincount(code_points))
    lookup[distinct] = [_classify_character(chr(code_point)) for code_point in distinct]
    return lookup[code_points]


@cache
def _classify_character(character: str) -> int:
    if unicodedata.category(character)[0] in "LM":
        return _UPPER if character.isupper() else _LOWER
    if character.isnumeric():
        return _DIGIT
    if character.isspace():
        return _SPACE
    return _STOP if character in _PUNCTUATION_CHARS else _SIGN
