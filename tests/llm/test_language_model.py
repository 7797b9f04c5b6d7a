"""Test lattice likelihood against exhaustive segmentation, and the unigram baseline against reference counts."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shelfmill.llm import inputs
from shelfmill.llm.language_model import LanguageModel
from shelfmill.llm.lattice import SubwordModel
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, words
from tests.support import assert_same_rows, make_df

PIECES = {
    b" ": -2,
    b" a": -1,
    b" ab": -3,
    b"a": -2,
    b"b": -2.5,
    b"ab": -1.5,
    b"bab": -4,
    "é".encode(): -3,
}


def enumerate_segmentations(model, data):
    """Yield every segmentation of the bytes as a list of piece IDs and its probability."""
    if not data:
        yield [], 1.0
    for piece_id, piece in enumerate(model.pieces):
        if data.startswith(piece):
            for suffix_ids, probability in enumerate_segmentations(
                model, data[len(piece) :]
            ):
                yield [piece_id, *suffix_ids], probability * math.exp(
                    model.scores[piece_id]
                )


def test_word_likelihood_sums_over_all_segmentations():
    model = SubwordModel(PIECES, end_score=-3)
    sample_words = ["a", "ababab", "babéa", "\x00?", "漢"]
    likelihoods = [
        sum(
            probability
            for _, probability in enumerate_segmentations(model, f" {word}".encode())
        )
        for word in sample_words
    ]
    assert model.log10_words(pa.array(sample_words)) == pytest.approx(
        np.log10(likelihoods)
    )
    assert np.exp(model.scores).sum() == pytest.approx(1)
    assert -math.inf < model.log10_words(pa.array(["ab" * 2000]))[0] < -1000


def test_lattice_steps_are_bounded_for_long_text_without_spaces():
    model = SubwordModel(PIECES, end_score=-3)
    phrase = "漢abébab"
    long_text = pa.array([phrase * 20_000])
    assert (
        max(len(lattice.step_offsets) for _, lattice in model._lattices(long_text)) < 10
    )
    single_score, double_score = model.log10_words(pa.array([phrase, phrase * 2]))
    assert model.log10_words(long_text)[0] == pytest.approx(
        single_score + 19_999 * (double_score - single_score)
    )


def test_em_iteration_sets_scores_from_expected_counts(spark):
    model = SubwordModel(PIECES, end_score=-3)
    word_counts = {"abab": 5, "bé": 2}
    expected_counts = np.exp(model.scores)
    expected_counts[-1] += 3
    for word, count in word_counts.items():
        segmentations = list(enumerate_segmentations(model, f" {word}".encode()))
        for piece_ids, probability in segmentations:
            np.add.at(
                expected_counts,
                piece_ids,
                count * probability / sum(p for _, p in segmentations),
            )
    counts_df = make_df(spark, list(word_counts.items()), "word string, count long")
    assert model.adapted(
        counts_df, 3, rounds=1, prior_weight=1
    ).scores == pytest.approx(np.log(expected_counts / expected_counts.sum()))


@pytest.mark.parametrize(
    ("training", "scored", "common_words"),
    [
        (EDGE_CASE_ROWS[::2], EDGE_CASE_ROWS, 50),
        ([], EDGE_CASE_ROWS[:8], 1 << 21),
        ([], [], 1 << 21),
    ],
    ids=["odd", "untrained", "empty"],
)
def test_every_row_gets_baseline_and_lattice_scores(
    spark, training, scored, common_words
):
    model = LanguageModel.fit(documents(spark, training), inputs.load_subword_model())
    counts = Counter(
        token for _, text in training for token in [*words(text, lower=True), ""]
    )
    assert model.n_tokens == counts.total()

    def expected_row(doc_id, text):
        tokens = [*words(text, lower=True), ""]
        baseline_score = sum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in tokens
        )
        lattice_score = (
            model.subwords.log10_words(pa.array(tokens[:-1], pa.string())).sum()
            + model.subwords.log10_end
        )
        return (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            baseline_score,
            float(lattice_score),
        )

    scores_df = model.score(documents(spark, scored), common_words=common_words)
    assert_same_rows(scores_df, [expected_row(*row) for row in scored])


def test_training_increases_likelihood_of_unseen_in_domain_text(spark):
    base_model = inputs.load_subword_model()
    unseen_words = pa.array(words(generate_text("unseen", 300)))
    trained_model = LanguageModel.fit(
        documents(spark, [(n, generate_text(n, 300)) for n in range(20)]), base_model
    ).subwords
    reversed_words = pa.array([word[::-1] for word in unseen_words.to_pylist()])
    assert (
        trained_model.log10_words(unseen_words).sum()
        > 0.7 * base_model.log10_words(unseen_words).sum()
    )
    assert (
        trained_model.log10_words(unseen_words).sum()
        > 0.7 * trained_model.log10_words(reversed_words).sum()
    )
