"""A toxicity classifier on bags of character n-grams.

A word's vector is the sum of the embeddings of its hashed n-grams, and a text's vector is the average over
its words. A linear softmax layer predicts the class, and both layers are trained jointly (Joulin et al., "Bag
of Tricks for Efficient Text Classification", 2017). A misspelling unseen in training still shares most of
its n-grams with the original word.

Only a few percent of words are informative, and a model with an embedding for every n-gram overfits before
it finds them. Feature selection therefore keeps only n-grams significantly more frequent in toxic examples.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfmill.llm import model_files, ragged, strings
from shelfmill.llm.tasks import map_texts, record
from shelfmill.llm.totals import aggregate_counts
from shelfmill.llm.training import sample_labelled_docs, minimise_with_adam, sigmoid
from shelfmill.sinks.files import write_table

_SLOT_BITS = 20
_NUM_SLOTS = 1 << _SLOT_BITS
_NGRAM_BYTES = (3, 4, 5, 6)

# Averages are per 100 words, smoothed by adding 20 to each word count so that no single word dominates.
_PER_WORDS, _EXTRA_WORDS = 100, 20

# Critical value of the G-test at p = 0.01.
_SIGNIFICANCE_THRESHOLD = 6.63

# Maps ASCII punctuation to spaces.
_WORD_BYTE_MAP = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)], np.uint8
)


class _SubwordFeatures:
    """The distinct words in a chunk of texts, and the hash ``slots`` of each word's n-grams."""

    def __init__(self, texts: pa.Array):
        data, offsets = strings.to_bytes(texts)
        words, self.offsets = strings.split_words(
            strings.from_bytes(_WORD_BYTE_MAP.take(data), offsets), lower=True
        )
        self.words, self.word_at = strings.distinct(words)
        self.word_share = _PER_WORDS / (np.diff(self.offsets) + _EXTRA_WORDS)

    def slots(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the hash slots and their per-word offsets, first for whole words and then for each n-gram length."""
        yield (strings.hash_strings(self.words) >> 64 - _SLOT_BITS).view(
            np.int64
        ), np.arange(len(self.words) + 1)
        data, offsets = strings.to_bytes(self.words)
        padded = np.insert(data, np.repeat(offsets, 2)[1:-1], ord(" "))
        offsets = offsets + 2 * np.arange(len(offsets))
        for n in _NGRAM_BYTES:
            counts = np.maximum(np.diff(offsets) - n + 1, 0)
            ngrams = strings.read_uint64(
                padded, ragged.concat_ranges(offsets[:-1], counts), n
            )
            yield (strings.mix64(ngrams) >> 64 - _SLOT_BITS).view(
                np.int64
            ), ragged.lengths_to_offsets(counts)

    def bags(self, slot_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse term counts for the slots in ``slot_mask``, as sorted (text index, slot, count) arrays."""
        text_keys = ragged.offsets_to_segment_ids(self.offsets) << _SLOT_BITS
        pair_keys = []
        for slots, offsets in self.slots():
            selected = np.flatnonzero(slot_mask[slots])
            slots_by_word = ragged.to_arrow(
                slots[selected], np.searchsorted(selected, offsets)
            )
            slots, offsets = ragged.from_arrow(slots_by_word.take(self.word_at))
            pair_keys.append(np.repeat(text_keys, np.diff(offsets)) | slots.to_numpy())
        pairs, counts = np.unique(np.concatenate(pair_keys), return_counts=True)
        return pairs >> _SLOT_BITS, pairs & _NUM_SLOTS - 1, counts


def _count_document_frequencies(
    totals: dict[str, np.ndarray], examples: pa.RecordBatch
) -> None:
    # Each byte of text yields several n-grams, so use smaller chunks than usual.
    for row_slice in ragged.iter_batch_slices(
        strings.to_bytes(examples["text"])[1], 1 << 18
    ):
        text_idx, slot, _ = _SubwordFeatures(examples["text"][row_slice]).bags(
            np.ones(_NUM_SLOTS, bool)
        )
        np.add.at(totals["holders"], slot, 1)
        np.add.at(
            totals["toxic"],
            slot[examples["label"].to_numpy()[row_slice][text_idx] >= 0.5],
            1,
        )


def _select_significant_slots(
    doc_freq: np.ndarray, toxic_freq: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the slots significantly more frequent in toxic examples (G-test), and their log odds ratios."""
    base_rate = (toxic_freq.sum() + 1) / (doc_freq.sum() + 2)
    slots = np.flatnonzero(toxic_freq > base_rate * doc_freq)
    doc_freq, toxic_freq, clean_freq = (
        doc_freq[slots],
        toxic_freq[slots],
        (doc_freq - toxic_freq)[slots],
    )
    g_stat = 2 * (
        toxic_freq * np.log(toxic_freq / doc_freq / base_rate)
        + clean_freq * np.log(np.maximum(clean_freq, 1) / doc_freq / (1 - base_rate))
    )
    top_idx = np.argsort(-g_stat, stable=True)[
        : min(limit, np.count_nonzero(g_stat >= _SIGNIFICANCE_THRESHOLD))
    ]
    return (
        slots[top_idx],
        np.log((toxic_freq / base_rate + 1) / (clean_freq / (1 - base_rate) + 1))[
            top_idx
        ],
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    return np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))


def _train(
    bags: pa.Array,
    labels: np.ndarray,
    log_odds: np.ndarray,
    dimensions: int,
    steps: int = 300,
    weight_decay: float = 3e-4,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit the embeddings, softmax weights and biases by minimising class-balanced cross-entropy.

    Each embedding is scaled by its slot's squared log odds ratio, so discriminative ones are regularised less.
    """
    entries, offsets = ragged.from_arrow(bags)
    feature_idx = entries.field("row").to_numpy()
    example_idx = ragged.offsets_to_segment_ids(offsets)
    scales = (log_odds / 3) ** 2
    values = entries.field("share").to_numpy() * scales[feature_idx]
    targets = np.stack([1 - labels, labels], axis=1)
    sample_weights = targets @ (0.5 / np.maximum(targets.sum(axis=0), 1))[:, None]
    embeddings = np.zeros((len(log_odds), dimensions))
    biases = np.zeros(2)
    weights = np.random.default_rng(0).standard_normal((dimensions, 2)) / np.sqrt(
        dimensions
    )

    def compute_gradients() -> list[np.ndarray]:
        # Both layers are linear, so apply the softmax weights first and average only two columns.
        logits = [
            np.bincount(example_idx, values * column[feature_idx], len(labels))
            for column in (embeddings @ weights).T
        ]
        errors = (
            _softmax(np.stack(logits, axis=1) + biases) - targets
        ) * sample_weights
        feature_grads = np.stack(
            [
                np.bincount(feature_idx, values * column[example_idx], len(scales))
                for column in errors.T
            ],
            axis=1,
        )
        return [
            feature_grads @ weights.T + weight_decay * embeddings,
            embeddings.T @ feature_grads + weight_decay * weights,
            errors.sum(axis=0),
        ]

    minimise_with_adam(
        [embeddings, weights, biases], compute_gradients, steps, rate=0.1
    )
    return embeddings * scales[:, None], weights, biases


@dataclass(frozen=True)
class SubwordSoftmax:
    """The ``embeddings`` of the selected n-gram ``slots``, and the softmax layer's ``weights`` and ``biases``."""

    slots: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text in a chunk is toxic."""
        # Both layers are linear, so each n-gram adds a fixed amount to the difference of the two logits.
        log_odds = np.zeros(_NUM_SLOTS, np.float32)
        log_odds[self.slots] = self.embeddings @ (
            self.weights[:, 1] - self.weights[:, 0]
        )
        subwords = _SubwordFeatures(texts)
        word_scores = sum(
            ragged.segment_sums(log_odds.take(slots).astype(float), offsets)
            for slots, offsets in subwords.slots()
        )
        mean_scores = (
            ragged.segment_sums(word_scores.take(subwords.word_at), subwords.offsets)
            * subwords.word_share
        )
        return pa.array(sigmoid(mean_scores + self.biases[1] - self.biases[0]))


@dataclass(frozen=True)
class ToxicityClassifier:
    """Scores a text by the probability that it would be labelled toxic (1). The model is under 1 MB."""

    model: SubwordSoftmax

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "toxic",
        id_col: str = "doc_id",
        text_col: str = "text",
        max_examples: int = 20_000,
        max_ngrams: int = 4096,
        dimensions: int = 16,
    ) -> "ToxicityClassifier":
        """Train on the full texts of at most ``max_examples`` documents that ``labels`` marks 0 or 1.

        Spark builds bags over the ``max_ngrams`` most discriminative n-grams, and only those bags are
        collected to the driver. See ``sample_labelled_docs`` for how null and duplicate labels are handled.
        With no labels, every score is 0.5.
        """
        examples = sample_labelled_docs(
            docs, labels, label_col, max_examples, id_col, text_col
        )
        counts = aggregate_counts(
            examples, _count_document_frequencies, holders=_NUM_SLOTS, toxic=_NUM_SLOTS
        )
        slots, log_odds = _select_significant_slots(
            counts["holders"], counts["toxic"], max_ngrams
        )

        def subword_bags(texts: pa.Array) -> pa.Array:
            slot_to_row = np.full(_NUM_SLOTS, -1, np.int32)
            slot_to_row[slots] = np.arange(len(slots))
            subwords = _SubwordFeatures(texts)
            text_idx, slot, count = subwords.bags(slot_to_row >= 0)
            entries = record(
                row=slot_to_row[slot],
                share=(count * subwords.word_share[text_idx]).astype(np.float32),
            )
            return ragged.to_arrow(
                entries, np.searchsorted(text_idx, np.arange(len(texts) + 1))
            )

        bag = map_texts(subword_bags, "array<struct<row: int, share: float>>", "text")
        table = (
            examples.select("doc_id", "label", bag.alias("bag"))
            .toArrow()
            .sort_by("doc_id")
        )
        params = _train(
            table["bag"].combine_chunks(),
            table["label"].to_numpy(),
            log_odds,
            dimensions,
        )
        return cls(SubwordSoftmax(slots, *params))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier to ``path``, overwriting any existing one, so later crawls are scored consistently."""
        write_table(model_files.arrays_to_rows(spark, **asdict(self.model)), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityClassifier":
        """Load the classifier last saved at ``path``."""
        return cls(
            SubwordSoftmax(
                **model_files.rows_to_arrays(model_files.read_model_rows(spark, path))
            )
        )

    def score(
        self, docs: DataFrame, text_col: str = "text", score_col: str = "score"
    ) -> DataFrame:
        """Add the probability that each full text is toxic as ``score_col``, replacing any column of that name.

        The score depends only on the text and assumes balanced classes. A null or empty text scores the same
        as any text with none of the selected n-grams. Each input row, including duplicates, produces one
        output row, and an empty input produces none.
        """
        return docs.withColumn(
            score_col, map_texts(self.model.probabilities, "double", text_col)
        )
