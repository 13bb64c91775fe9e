"""Language identification by sparse multinomial logistic regression on character n-grams.

Text is lowercased, and each run of non-letter characters is collapsed to one space. The hashed
1- to 3-grams are weighted by TF-IDF. The model is trained by follow-the-regularised-leader (FTRL)
with an elastic-net penalty (McMahan et al., 2013), and the probabilities are calibrated by
temperature scaling (Guo et al., 2017).
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8

from footfall.llm.columns import unused_column_name, with_struct_fields
from footfall.llm.model_files import load_arrays, save_arrays
from footfall.llm.sampling import Sample, SampleBounds, draw_sample, sampling_columns
from footfall.llm.workers import map_texts, ship_library

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 18
NUM_FEATURES = 1 << FEATURE_BITS
CHARACTERS_AT_ONCE = 1 << 18
CALIBRATION_STRIDE = 5

# Sparse vector as (feature indices, values).
SparseFeatures = tuple[np.ndarray, np.ndarray]

_SPACE = np.uint32(ord(" "))
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LETTER_PATTERN = r"\p{L}"
_PREDICTION_SCHEMA = "lang_pred string, score double"


@functools.cache
def _build_letter_table() -> np.ndarray:
    """Build a code point lookup table that keeps letters and maps everything else to a space."""
    codes = np.arange(0x110000, dtype=np.uint32)
    return np.where(np.strings.isalpha(codes.view("U1")), codes, _SPACE)


def _hashed_ngrams(text: str) -> Iterator[np.ndarray]:
    """Yield the feature indices of all n-grams, one chunk of text at a time."""
    context = np.full(MAX_NGRAM_LENGTH - 1, _SPACE)
    padded = text.lower() + " "
    for start in range(0, len(padded), CHARACTERS_AT_ONCE):
        chunk = padded[start : start + CHARACTERS_AT_ONCE].encode("utf-32-le")
        codes = np.concatenate(
            [context[-1:], _build_letter_table().take(np.frombuffer(chunk, np.uint32))]
        )
        is_letter = codes != _SPACE
        codes = np.concatenate([context, codes[1:][is_letter[1:] | is_letter[:-1]]])
        hashes = np.empty((MAX_NGRAM_LENGTH, len(codes) - len(context)), np.uint32)
        suffix_hash = np.uint32(0)
        for lag in range(MAX_NGRAM_LENGTH):
            lagged_codes = codes[len(context) - lag : len(codes) - lag]
            suffix_hash = np.multiply(
                suffix_hash ^ lagged_codes, _HASH_MULTIPLIER, out=hashes[lag]
            )
        yield hashes.ravel() >> (32 - FEATURE_BITS)
        context = codes[-len(context) :]


def count_ngrams(text: str) -> SparseFeatures:
    """Return feature indices and counts for the full text. Both are empty if it has no letters."""
    if len(text) < CHARACTERS_AT_ONCE:
        return np.unique(np.concatenate(list(_hashed_ngrams(text))), return_counts=True)
    counts = sum(
        np.bincount(hashes, minlength=NUM_FEATURES) for hashes in _hashed_ngrams(text)
    )
    return np.flatnonzero(counts), counts[counts > 0]


def tf_idf(text: str, idf: np.ndarray) -> SparseFeatures:
    """Return a sparse, L2-normalized TF-IDF vector with sublinear (log) term frequencies."""
    features, counts = count_ngrams(text)
    values = (1 + np.log(counts, dtype=np.float32)) * idf.take(features)
    return features, values / np.sqrt(values @ values)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier. Its size depends on the number of languages, not on the corpus.

    ``rows`` maps each feature to its row in ``weights``. All zero-weight features share row 0.
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new file, so later data loads can be scored without labels."""
        save_arrays(spark, path, vars(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load a saved model."""
        arrays = load_arrays(spark, path)
        languages = arrays.pop("languages")
        temperature = arrays.pop("temperature")
        return cls(tuple(languages.tolist()), temperature=float(temperature), **arrays)

    def logits(self, features: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return the uncalibrated logit for each language."""
        return (values @ self.weights.take(self.rows.take(features), axis=0)).astype(
            np.float64
        )

    def predict(self, text: str) -> tuple[str, float]:
        """Return the most likely language and its probability. Ties are broken alphabetically."""
        features, values = tf_idf(text, self.idf)
        if not len(features) or not self.languages:
            return UNDETERMINED, 0.0
        probabilities = _softmax(self.logits(features, values) / self.temperature)
        return self.languages[probabilities.argmax()], float(probabilities.max())


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL-Proximal hyperparameters: learning rate, L1 and L2 penalties, and number of updates."""

    alpha: float = 1.0
    beta: float = 0.05
    l1: float = 0.01
    l2: float = 0.01
    updates: int = 8_000

    def fit(
        self, vectors: list[SparseFeatures], labels: np.ndarray, shape: tuple[int, int]
    ) -> np.ndarray:
        """Fit a (feature, class) weight matrix, with one update per example in shuffled order."""
        z = np.zeros(shape, np.float32)
        grad_sq_sum = np.zeros(shape, np.float32)
        order = np.random.default_rng(0).permutation(max(self.updates, len(vectors)))
        for example_idx in order % len(vectors):
            features, values = vectors[example_idx]
            active_z = z.take(features, axis=0)
            active_sq_sum = grad_sq_sum.take(features, axis=0)
            weights = self._weights(active_z, active_sq_sum)
            errors = _softmax(values @ weights)
            errors[labels[example_idx]] -= 1
            gradient = np.outer(values, errors)
            updated_sq_sum = active_sq_sum + gradient**2
            sigma = (np.sqrt(updated_sq_sum) - np.sqrt(active_sq_sum)) / self.alpha
            z[features] = active_z + gradient - sigma * weights
            grad_sq_sum[features] = updated_sq_sum
        return self._weights(z, grad_sq_sum)

    def _weights(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        thresholded = np.clip(z, -self.l1, self.l1) - z
        return thresholded / ((self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature that minimizes log loss, by bisection on the loss gradient.

    Label smoothing with one pseudo-example keeps a perfectly classified sample from driving the
    temperature to zero.
    """
    num_examples, num_classes = logits.shape
    targets = (np.eye(num_classes)[labels] * num_examples + 1 / num_classes) / (
        num_examples + 1
    )
    low, high = 1e-2, 1e2
    for _ in range(40):
        mid = (low * high) ** 0.5
        is_overconfident = ((_softmax(logits / mid) - targets) * logits).sum() > 0
        low, high = (mid, high) if is_overconfident else (low, mid)
    return mid


def train_model(sample: Sample, idf: np.ndarray, ftrl: FtrlConfig) -> LanguageModel:
    """Fit the weights on 80% of each language's texts, and the temperature on the 20% holdout."""
    feature_to_row = np.zeros(NUM_FEATURES, np.int32)
    if not sample.texts:
        return LanguageModel((), idf, feature_to_row, np.zeros((1, 0), np.float32))
    languages, labels = np.unique(np.array(sample.labels, object), return_inverse=True)
    is_holdout = np.zeros(len(labels), bool)
    for label in range(len(languages)):
        is_holdout[
            np.flatnonzero(labels == label)[
                CALIBRATION_STRIDE - 1 :: CALIBRATION_STRIDE
            ]
        ] = True

    vectors = [tf_idf(text, idf) for text in sample.texts]
    seen_features = np.unique(np.concatenate([features for features, _ in vectors]))
    feature_to_row[seen_features] = np.arange(len(seen_features))
    train_vectors = [
        (feature_to_row[vectors[i][0]], vectors[i][1])
        for i in np.flatnonzero(~is_holdout)
    ]
    weights = ftrl.fit(
        train_vectors, labels[~is_holdout], (len(seen_features), len(languages))
    )

    is_nonzero = weights.any(axis=1)
    feature_to_row[seen_features] = is_nonzero * is_nonzero.cumsum()
    model = LanguageModel(
        tuple(languages),
        idf,
        feature_to_row,
        np.insert(weights[is_nonzero], 0, 0, axis=0),
    )
    if not is_holdout.any():
        return model
    logits = np.array([model.logits(*vectors[i]) for i in np.flatnonzero(is_holdout)])
    return replace(model, temperature=fit_temperature(logits, labels[is_holdout]))


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count document frequencies in a partition. An extra feature holds the total document count."""
    doc_freqs = np.zeros(NUM_FEATURES + 1, np.int64)
    for batch in batches:
        doc_freqs[NUM_FEATURES] += batch.num_rows
        for text in batch.column(0):
            doc_freqs[count_ngrams(text.as_py())[0]] += 1
    features = np.flatnonzero(doc_freqs)
    yield pa.record_batch({"feature": features, "documents": doc_freqs[features]})


def compute_idf(texts: DataFrame) -> np.ndarray:
    """Compute each feature's smoothed IDF over all of ``texts``, a single non-null column."""
    ship_library(texts.sparkSession)
    sanitized = texts.toDF("text").select(make_valid_utf8("text").alias("text"))
    partial_counts = sanitized.mapInArrow(
        _count_document_frequencies, "feature bigint, documents bigint"
    )
    totals = partial_counts.groupBy("feature").agg(F.sum("documents")).toArrow()
    doc_freqs = np.zeros(NUM_FEATURES + 1)
    doc_freqs[totals.column(0).to_numpy()] = totals.column(1).to_numpy()
    return (
        1 + np.log((1 + doc_freqs[NUM_FEATURES]) / (1 + doc_freqs[:NUM_FEATURES]))
    ).astype(np.float32)


def fit_language_model(
    docs: DataFrame,
    bounds: SampleBounds = SampleBounds(),
    ftrl: FtrlConfig = FtrlConfig(),
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Train a classifier on the documents that have a label and at least one letter.

    Document frequencies are counted over all of them, including duplicate rows. The weights and
    temperature are fitted on a sample limited by ``bounds``. If no documents qualify, the model
    has no languages.
    """
    label = col(label_column).cast("string")
    labelled = docs.filter(label.isNotNull() & col(text_column).rlike(_LETTER_PATTERN))
    texts = labelled.select(text_column)
    candidates = labelled.select(label.alias("label"), *sampling_columns(text_column))
    sample = draw_sample(candidates, texts, bounds)
    return train_model(sample, compute_idf(texts), ftrl)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, replacing any columns with those names.

    Both depend only on the full text, so duplicate rows get the same prediction. The result is
    ``und`` with score 0 if the text is null, empty or has no letters, or if the model has no
    languages. Ties are broken alphabetically. Empty input returns no rows. Does not shuffle.
    """
    return with_struct_fields(
        docs,
        map_texts(docs.sparkSession, model.predict, text_column, _PREDICTION_SCHEMA),
    )


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows whose predicted language scores at least ``min_score``, columns unchanged.

    Texts that are null, empty or have no letters are always dropped. If the model has no
    languages, all other rows are kept.
    """
    if not model.languages:
        return docs.filter(col(text_column).rlike(_LETTER_PATTERN))
    prediction_column = unused_column_name(docs, "_prediction")
    prediction = map_texts(
        docs.sparkSession, model.predict, text_column, _PREDICTION_SCHEMA
    )
    score = col(prediction_column)["score"]
    return (
        docs.withColumn(prediction_column, prediction)
        .filter((score > 0) & (score >= min_score))
        .drop(prediction_column)
    )
