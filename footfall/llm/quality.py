"""Score document quality with a small byte-level convolutional network.

A text's UTF-8 bytes are split into overlapping chunks that cover the whole text. Each chunk is
embedded, convolved and max-pooled, then passed through a hidden layer to produce one logit. The
mean chunk logit is the log-odds that the document is high quality.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from footfall.llm.model_files import load_arrays, save_arrays
from footfall.llm.sampling import Sample, SampleBounds, draw_sample, sampling_columns
from footfall.llm.workers import map_texts

CHUNK_SIZE = 256
CHUNK_STRIDE = 248
KERNEL_SIZE = 4
EMBEDDING_DIM = 8
NUM_FILTERS = 32
HIDDEN_DIM = 16
PADDING_ID = 256
CHUNKS_PER_BATCH = 16

TEXTS_PER_STEP = 32
CHUNKS_PER_TEXT = 2
LEARNING_RATE = 0.01
WEIGHT_DECAY = 0.1


class ByteNetwork(NamedTuple):
    """The network weights, about 3,600 parameters."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> ByteNetwork:
        """Initialise random weights with a zero output layer, so every text scores 0.5."""

        def random_normal(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        return cls(
            embedding=random_normal(0.3, PADDING_ID + 1, EMBEDDING_DIM),
            filters=random_normal(
                (KERNEL_SIZE * EMBEDDING_DIM) ** -0.5,
                NUM_FILTERS,
                KERNEL_SIZE * EMBEDDING_DIM,
            ),
            hidden=random_normal(NUM_FILTERS**-0.5, NUM_FILTERS, HIDDEN_DIM),
            hidden_bias=random_normal(0, HIDDEN_DIM),
            output=random_normal(0, HIDDEN_DIM),
            output_bias=random_normal(0, 1),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the weights to a new file, so later data loads are scored consistently."""
        save_arrays(spark, path, self._asdict())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ByteNetwork:
        """Load a saved network."""
        return cls(**load_arrays(spark, path))

    def probability(self, text: str) -> float:
        """Return the probability that the full text is high quality."""
        byte_ids = _to_padded_byte_ids(text)
        chunks = sliding_window_view(byte_ids, CHUNK_SIZE)
        starts = chunk_starts(len(byte_ids))
        logit_sum = 0.0
        for offset in range(0, len(starts), CHUNKS_PER_BATCH):
            _, feature_maps = self._convolve(
                chunks[starts[offset : offset + CHUNKS_PER_BATCH]]
            )
            logit_sum += float(self._vote(feature_maps.max(axis=2).T)[1].sum())
        return float(_sigmoid(logit_sum / len(starts)))

    def gradients(self, chunks: np.ndarray, labels: np.ndarray) -> ByteNetwork:
        """Compute the gradient of the log loss for chunks shaped (text, chunk, byte)."""
        flat_chunks = chunks.reshape(-1, CHUNK_SIZE)
        chunks_per_text = chunks.shape[1]
        windows, feature_maps = self._convolve(flat_chunks)
        max_indices = feature_maps.argmax(axis=2)
        pooled = np.take_along_axis(feature_maps, max_indices[..., None], axis=2)[
            ..., 0
        ].T
        activations, logits = self._vote(pooled)

        errors = _sigmoid(logits.reshape(-1, chunks_per_text).mean(axis=1)) - labels
        d_logits = np.repeat(errors / chunks_per_text, chunks_per_text).astype(
            logits.dtype
        )
        d_hidden = np.outer(d_logits, self.output) * (1 - activations**2)
        d_pooled = self.hidden @ d_hidden.T
        # With max pooling, only the window with each filter's maximum affects the loss.
        chunk_indices = np.arange(len(flat_chunks))
        d_filters = np.einsum(
            "fc,fcw->fw", d_pooled, windows[chunk_indices, max_indices]
        )
        selected_bytes = sliding_window_view(flat_chunks, KERNEL_SIZE, axis=1)[
            chunk_indices, max_indices
        ]
        tap_indices = np.arange(NUM_FILTERS * KERNEL_SIZE).reshape(
            NUM_FILTERS, 1, KERNEL_SIZE
        )
        d_byte_taps = np.zeros(
            (PADDING_ID + 1, NUM_FILTERS * KERNEL_SIZE), logits.dtype
        )
        np.add.at(d_byte_taps, (selected_bytes, tap_indices), d_pooled[..., None])
        return ByteNetwork(
            embedding=d_byte_taps @ self.filters.reshape(-1, EMBEDDING_DIM),
            filters=d_filters,
            hidden=pooled.T @ d_hidden,
            hidden_bias=d_hidden.sum(axis=0),
            output=d_logits @ activations,
            output_bias=d_logits.sum(keepdims=True),
        )

    def _convolve(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return windows (chunk, position, input) and feature maps (filter, chunk, position)."""
        embedded = self.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
        windows = sliding_window_view(embedded, KERNEL_SIZE * EMBEDDING_DIM, axis=1)[
            :, ::EMBEDDING_DIM
        ]
        feature_maps = self.filters @ windows.reshape(-1, KERNEL_SIZE * EMBEDDING_DIM).T
        return windows, feature_maps.reshape(NUM_FILTERS, len(chunks), -1)

    def _vote(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        activations = np.tanh(pooled @ self.hidden + self.hidden_bias)
        return activations, activations @ self.output + self.output_bias


def chunk_starts(length: int) -> np.ndarray:
    """Return chunk offsets for ``length >= CHUNK_SIZE``. The last chunk ends at ``length``."""
    return np.minimum(
        np.arange(0, length - CHUNK_SIZE + CHUNK_STRIDE, CHUNK_STRIDE),
        length - CHUNK_SIZE,
    )


def _to_padded_byte_ids(text: str) -> np.ndarray:
    byte_ids = np.frombuffer(text.encode(), np.uint8)
    if len(byte_ids) >= CHUNK_SIZE:
        return byte_ids
    return np.concatenate(
        [byte_ids, np.full(CHUNK_SIZE - len(byte_ids), PADDING_ID, np.uint16)]
    )


def _sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def train_network(sample: Sample, steps: int, seed: int) -> ByteNetwork:
    """Train the network with AdamW on mini-batches of randomly positioned text chunks."""
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(rng)
    if not sample.texts:
        return network
    text_chunks = [
        sliding_window_view(_to_padded_byte_ids(text), CHUNK_SIZE)
        for text in sample.texts
    ]
    labels = np.array(sample.labels, np.int64)
    # Use class-balanced sampling, then correct the output bias for the class prior at the end.
    sampling_weights = 1 / np.bincount(labels)[labels]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_indices = rng.choice(
            len(text_chunks),
            TEXTS_PER_STEP,
            p=sampling_weights / sampling_weights.sum(),
        )
        relative_offsets = rng.random((TEXTS_PER_STEP, CHUNKS_PER_TEXT))
        chunks = [
            text_chunks[i][(offsets * len(text_chunks[i])).astype(int)]
            for i, offsets in zip(batch_indices, relative_offsets)
        ]
        gradients = network.gradients(np.stack(chunks), labels[batch_indices])
        learning_rate = LEARNING_RATE * min(1, 2 * (1 - step / steps))
        for param, gradient, first_moment, second_moment in zip(
            network, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6)
            )
            param -= learning_rate * (update + WEIGHT_DECAY * param)
    negative_weight, positive_weight = (
        np.bincount(labels, sample.weights, minlength=2) + 1
    )
    return network._replace(
        output_bias=network.output_bias
        + np.float32(np.log(positive_weight / negative_weight))
    )


def fit_quality_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    bounds: SampleBounds = SampleBounds(),
    steps: int = 600,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> ByteNetwork:
    """Train on a sample, limited by ``bounds``, of the documents labelled 0 or 1 in ``labels_df``.

    The id is used only as the join key. Null ids, other label values and unmatched labels are
    ignored, and duplicate rows count once. If no labels remain, every text scores 0.5.
    """
    label = col(label_column).cast("int")
    train_labels_df = labels_df.select(col(id_column).alias("id"), label.alias("label"))
    train_labels_df = train_labels_df.filter("label IN (0, 1)").distinct()
    summaries_df = docs_df.select(
        col(id_column).alias("id"), *sampling_columns(text_column)
    )
    sample = draw_sample(
        summaries_df.join(train_labels_df, "id"), docs_df.select(text_column), bounds
    )
    return train_network(sample, steps, seed)


def score_quality(
    docs_df: DataFrame, network: ByteNetwork, text_column: str = "text"
) -> DataFrame:
    """Add or replace a ``score`` column with values from 0 to 1. No shuffle is required.

    Scores depend only on the text, so duplicate rows get the same score. Null is scored as an
    empty string, which is one chunk of padding. Long texts are scored in full, in batches of
    chunks. Empty input returns an empty DataFrame.
    """
    score = map_texts(docs_df.sparkSession, network.probability, text_column, "double")
    return docs_df.withColumn("score", score)
