"""Quality classifier: pooled random-indexing word vectors, a two-layer network and temperature scaling.

The word vectors are learned from the whole corpus without labels. The network is trained on a bounded sample of
labelled documents. Its logits are divided by a temperature fitted on out-of-fold predictions (Guo et al.,
"On Calibration of Modern Neural Networks", 2017), so scores can be thresholded as calibrated probabilities.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from shelfmill.llm import model_files, ragged, strings
from shelfmill.llm.tasks import map_texts, broadcast_per_worker, temporary_per_worker
from shelfmill.llm.texts import sanitize_text
from shelfmill.llm.training import sample_labelled_docs, minimise_with_adam, sigmoid
from shelfmill.llm.word_vectors import WordVectors, fit_word_vectors
from shelfmill.sinks.files import write_table

_FOLDS = 4
_STEPS, _BATCH, _DECAY = 1000, 256, 1e-3


class Network(NamedTuple):
    """A binary classifier with one hidden ReLU layer over standardised features."""

    centre: np.ndarray
    scale: np.ndarray
    first: np.ndarray
    first_bias: np.ndarray
    second: np.ndarray
    second_bias: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, hidden_units: int
    ) -> "Network":
        """Train with cross-entropy loss. With no training examples, every logit is 0."""
        rng = np.random.default_rng(0)
        n_features = features.shape[1]
        params = [
            rng.standard_normal((n_features, hidden_units), np.float32)
            / n_features**0.5,
            *(np.zeros(size, np.float32) for size in (hidden_units, hidden_units, 1)),
        ]
        if not len(labels):
            return cls(
                np.zeros(n_features, np.float32),
                np.ones(n_features, np.float32),
                *params,
            )
        network = cls(features.mean(axis=0), features.std(axis=0) + 1e-4, *params)
        batches = (rng.integers(len(labels), size=_BATCH) for _ in range(_STEPS))
        gradients = (
            network._gradients(features[batch], labels[batch]) for batch in batches
        )
        minimise_with_adam(params, gradients.__next__, _STEPS, rate=0.01)
        return network

    def _forward(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inputs = (features - self.centre) / self.scale
        hidden = np.maximum(inputs @ self.first + self.first_bias, 0)
        return inputs, hidden, hidden @ self.second + self.second_bias

    def _gradients(self, features: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        inputs, hidden, logits = self._forward(features)
        logit_grads = ((sigmoid(logits) - labels) / len(labels)).astype(np.float32)
        hidden_grads = np.outer(logit_grads, self.second) * (hidden > 0)
        return [
            inputs.T @ hidden_grads + _DECAY * self.first,
            hidden_grads.sum(axis=0),
            logit_grads @ hidden + _DECAY * self.second,
            logit_grads.sum(keepdims=True),
        ]

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log odds of label 1."""
        return self._forward(features.astype(np.float64))[2]


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises the cross-entropy of the scaled logits.

    Labels are smoothed as in Platt (1999); otherwise perfectly classified examples would drive it to zero.
    """
    n_positive = labels.sum()
    targets = labels * (n_positive + 1) / (n_positive + 2) + (1 - labels) / (
        len(labels) - n_positive + 2
    )

    def loss(temperature: float) -> float:
        return np.sum(
            np.logaddexp(0, logits / temperature) - targets * logits / temperature
        )

    return float(min(np.geomspace(0.1, 10, 201), key=loss))


def _compute_out_of_fold_logits(
    features: np.ndarray, labels: np.ndarray, hidden_units: int
) -> np.ndarray:
    """Return each example's logit from a network trained on the other folds. Folds are stratified by label."""
    fold_ids = np.argsort(np.argsort(labels, stable=True)) % _FOLDS
    logits = np.zeros(len(labels))
    for held_out in (fold_ids == fold for fold in range(_FOLDS)):
        logits[held_out] = Network.fit(
            features[~held_out], labels[~held_out], hidden_units
        ).logits(features[held_out])
    return logits


def _collect_features_and_labels(
    examples: DataFrame, word_vectors: WordVectors
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the pooled vectors and labels of a labelled sample to the driver, ordered by document id."""
    n_features = word_vectors.pool(pa.array([""])).size
    with temporary_per_worker(
        examples.sparkSession,
        WordVectors,
        word_vectors.vocabulary,
        word_vectors.vectors,
    ) as get_vectors:

        def pool_vectors(texts: pa.Array) -> pa.Array:
            return ragged.to_arrow(
                get_vectors().pool(texts).ravel(),
                n_features * np.arange(len(texts) + 1),
            )

        pooled = map_texts(pool_vectors, "array<float>", "text").alias("pooled")
        table = examples.select("doc_id", "label", pooled).toArrow()

    # Write each chunk to its sorted rows; sorting the table would make two more copies of all vectors.
    order = np.argsort(table["doc_id"].to_numpy())
    chunks = table["pooled"].chunks
    features = np.empty((len(table), n_features), np.float32)
    for chunk, row_indices in zip(
        chunks, np.split(np.argsort(order), np.cumsum([len(chunk) for chunk in chunks]))
    ):
        features[row_indices] = chunk.flatten().to_numpy().reshape(-1, n_features)
    return features, table["label"].to_numpy()[order]


@dataclass(frozen=True)
class QualityClassifier:
    """Predicts the probability that a text is high quality (label 1). The model size is about 22 MB."""

    words: WordVectors
    network: Network
    temperature: float
    n_examples: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        id_col: str = "doc_id",
        text_col: str = "text",
        max_examples: int = 50_000,
        hidden_units: int = 32,
    ) -> "QualityClassifier":
        """Fit word vectors on all of ``docs`` and train the network on at most ``max_examples`` labelled documents.

        Only their pooled vectors (0.5 KB each) are collected to the driver. See ``sample_labelled_docs`` for how
        irregular labels are handled. With no labelled examples, every score is 0.5.
        """
        word_vectors = fit_word_vectors(
            docs.select(sanitize_text(text_col).alias("text"))
        )
        examples = sample_labelled_docs(
            docs, labels, label_col, max_examples, id_col, text_col
        )
        features, targets = _collect_features_and_labels(examples, word_vectors)
        temperature = fit_temperature(
            _compute_out_of_fold_logits(features, targets, hidden_units), targets
        )
        return cls(
            word_vectors,
            Network.fit(features, targets, hidden_units),
            temperature,
            len(targets),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier to ``path``, overwriting any existing one, so later crawls are scored consistently."""
        word_bytes, word_offsets = strings.to_bytes(self.words.vocabulary)
        rows = model_files.arrays_to_rows(
            spark,
            word_bytes=word_bytes,
            word_offsets=word_offsets,
            vectors=self.words.vectors,
            temperature=self.temperature,
            n_examples=self.n_examples,
            **self.network._asdict(),
        )
        write_table(rows, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityClassifier":
        """Load the classifier most recently saved to ``path``."""
        arrays = model_files.rows_to_arrays(model_files.read_model_rows(spark, path))
        word_vectors = WordVectors(
            strings.from_bytes(arrays["word_bytes"], arrays["word_offsets"]),
            arrays["vectors"],
        )
        network = Network(*(arrays[name] for name in Network._fields))
        return cls(
            word_vectors,
            network,
            float(arrays["temperature"]),
            int(arrays["n_examples"]),
        )

    def _probability(self, docs: DataFrame, text_col: str) -> Column:
        get_vectors = broadcast_per_worker(
            docs.sparkSession, WordVectors, self.words.vocabulary, self.words.vectors
        )
        network = self.network
        temperature = self.temperature

        def predict_quality(texts: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(network.logits(get_vectors().pool(texts)) / temperature)
            )

        return map_texts(predict_quality, "double", text_col)

    def score(
        self, docs: DataFrame, text_col: str = "text", score_col: str = "score"
    ) -> DataFrame:
        """Add ``score_col`` with each full text's score from 0 to 1, replacing any existing column of that name.

        The score depends only on the text. Null, empty and blank texts are all scored as having no words.
        Each input row, including duplicates, produces one output row; empty input gives empty output.
        """
        return docs.withColumn(score_col, self._probability(docs, text_col))

    def accepted(
        self, docs: DataFrame, threshold: float, text_col: str = "text"
    ) -> DataFrame:
        """Return the rows that score at least ``threshold``, with all columns unchanged.

        A classifier trained on no examples has no basis for filtering, so it returns every row.
        """
        return (
            docs.where(self._probability(docs, text_col) >= threshold)
            if self.n_examples
            else docs
        )
