"""Test the classifiers on held-out rows. The low-quality and toxic examples are synthetic."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from shelfmill.llm.quality import QualityClassifier, fit_temperature
from shelfmill.llm.toxicity import ToxicityClassifier
from shelfmill.llm.training import sample_labelled_docs, sigmoid
from shelfmill.llm.word_vectors import fit_word_vectors
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    as_multiset,
    documents,
    extra_columns_preserved,
    generate_text,
)
from tests.support import make_df

INSULTS = ["blockhead", "nincompoop", "scoundrel"]


def junk(seed):
    corrupt_word = [
        lambda word: word.upper() + "!!",
        lambda word: word + " |",
        lambda word: f"{word} " * 9,
    ][seed % 3]
    return " ".join(map(corrupt_word, generate_text(seed, 80).split()))


def rude(seed, insults=INSULTS):
    return f"{generate_text(seed, 80)} {', '.join(random.Random(seed).sample(insults, 2))}!"


def fit(spark, classifier, make_positive, make_negative):
    rows = [
        (n, (make_positive if n % 2 else make_negative)(n)) for n in range(100, 260)
    ]
    labels = [
        *((n, n % 2) for n, _ in rows),
        (100, 0),
        (101, None),
        (None, 1),
        (999, 1),
    ]
    return classifier.fit(
        documents(spark, rows + EDGE_CASE_ROWS),
        make_df(spark, labels, "doc_id long, mark int"),
        "mark",
    )


def clean(seed):
    return generate_text(seed, 80)


@pytest.fixture(scope="module")
def quality(spark):
    return fit(spark, QualityClassifier, clean, junk)


@pytest.fixture(scope="module")
def toxicity(spark):
    return fit(spark, ToxicityClassifier, rude, clean)


def test_quality_filter_rejects_held_out_junk_and_accepts_clean_text(spark, quality):
    rows = [(n, clean(n) if n < 30 else junk(n)) for n in range(60)]
    accepted_rows = quality.accepted(documents(spark, rows), 0.7).collect()
    assert sorted(row.doc_id for row in accepted_rows) == list(
        range(30)
    ) and extra_columns_preserved(accepted_rows)


def test_detects_held_out_insults_even_when_misspelled(toxicity):
    def score_texts(texts):
        return toxicity.model.probabilities(pa.array(texts)).to_numpy()

    assert score_texts([clean(n) for n in range(30)]).max() < 0.3
    assert score_texts([rude(n) for n in range(30)]).min() > 0.9
    assert (
        score_texts(
            [rude(n, ["BLOCKHEADD", "nincompooop", "sscoundrel"]) for n in range(30)]
        ).min()
        > 0.7
    )


@pytest.mark.parametrize("name", ["quality", "toxicity"])
def test_scores_every_row_based_only_on_its_text(spark, request, name, rows):
    scored_rows = request.getfixturevalue(name).score(documents(spark, rows)).collect()
    assert as_multiset([row[:2] for row in scored_rows]) == as_multiset(
        rows
    ) and extra_columns_preserved(scored_rows, "score")
    score_by_text = {row.text or "": row.score for row in scored_rows}
    assert all(
        0 <= row.score <= 1
        and row.score == pytest.approx(score_by_text[row.text or ""])
        for row in scored_rows
    )


@pytest.mark.parametrize("name", ["quality", "toxicity"])
def test_save_overwrites_existing_model_and_load_preserves_scores(
    spark, request, name, tmp_path
):
    trained = request.getfixturevalue(name)
    docs_df = documents(spark, EDGE_CASE_ROWS)
    path = f"{tmp_path}/model"
    untrained = trained.fit(
        documents(spark, []), make_df(spark, [], "doc_id long, mark int"), "mark"
    )
    for classifier in (untrained, trained):
        classifier.save(spark, path)
        assert as_multiset(classifier.load(spark, path).score(docs_df)) == as_multiset(
            classifier.score(docs_df)
        )


@pytest.mark.parametrize("classifier", [QualityClassifier, ToxicityClassifier])
def test_scores_default_to_one_half_without_training_data(spark, classifier):
    untrained = classifier.fit(
        documents(spark, []), make_df(spark, [], "doc_id long, mark int"), "mark"
    )
    assert {
        row.score
        for row in untrained.score(documents(spark, EDGE_CASE_ROWS[:7])).collect()
    } == {0.5}


def test_training_sample_is_bounded_and_deduplicated_by_id(spark):
    labels_df = make_df(
        spark,
        [(8, 1), (8, 0), (4, 1), (5, None), (None, 1), (77, 1)],
        "doc_id long, mark int",
    )
    for max_examples in (1, 5):
        sample_df = sample_labelled_docs(
            documents(spark, EDGE_CASE_ROWS),
            labels_df,
            "mark",
            max_examples,
            "doc_id",
            "text",
        )
        actual = as_multiset(sample_df.select("doc_id", "label"))
        assert actual <= as_multiset([(8, 0.5), (4, 1.0)]) and actual.total() == min(
            max_examples, 2
        )


def test_words_in_similar_contexts_get_similar_vectors(spark):
    rows = [(1, "the cat sat down"), (2, "the dog sat down"), (3, "some green tea")]
    model = fit_word_vectors(documents(spark, rows).select("text"))
    cat, dog, green = (
        model.vectors[model.vocabulary.to_pylist().index(word)]
        for word in ("cat", "dog", "green")
    )
    assert cat @ dog == pytest.approx(1) and cat @ green < 0.5
    long_embedding, short_embedding = model.pool(
        pa.array(["cat green " * 5000, "cat green"])
    )
    assert long_embedding[:-1] == pytest.approx(short_embedding[:-1], abs=1e-3)


def test_rare_words_with_same_suffix_are_distinguished_by_context(spark):
    rare_words = ["walking", "talking", "zzxqing", "z" * 40 + "ing"]
    texts = [f"we were {word} home" for word in rare_words[:2]] + [
        f"buy now {word} free" for word in rare_words[2:]
    ]
    model = fit_word_vectors(
        documents(spark, list(enumerate(texts))).select("text"), vocabulary_size=6
    )
    walking, talking, short_junk, long_junk = model.pool(pa.array(rare_words))[:, :64]
    assert min(walking @ talking, short_junk @ long_junk) > 0.99
    assert max(walking @ short_junk, walking @ long_junk) < 0.8


def test_vocabulary_uses_exact_counts_regardless_of_partitioning(spark):
    rows = [(f"a{n} a{n} a{n} b{n} b{n} everywhere",) for n in range(4)]
    text_dfs = (
        spark.sparkContext.parallelize(rows, n_partitions).toDF("text string")
        for n_partitions in (1, 4)
    )
    single_partition, multi_partition = (
        fit_word_vectors(df, vocabulary_size=2) for df in text_dfs
    )
    assert (
        single_partition.vocabulary.to_pylist()
        == multi_partition.vocabulary.to_pylist()
        == ["everywhere", "a0"]
    )
    assert np.array_equal(single_partition.vectors, multi_partition.vectors)


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 5000)
    labels = (rng.random(5000) < sigmoid(logits)).astype(float)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_peak_driver_memory_is_under_twice_the_word_vector_size(spark):
    docs_df = documents(
        spark, [(n, " ".join(f"word{n}x{k}" for k in range(400))) for n in range(5)]
    )
    fit_word_vectors(docs_df, vocabulary_size=10, dimensions=2)
    tracemalloc.start()
    try:
        vectors = fit_word_vectors(docs_df, vocabulary_size=10).vectors
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert vectors.any() and peak_bytes < 2 * vectors.nbytes


def test_quality_classifier_fit_destroys_broadcast_variables(spark, monkeypatch):
    original_broadcast = spark.sparkContext.broadcast
    broadcasts = []
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: broadcasts.append(original_broadcast(value)) or broadcasts[-1],
    )
    docs_df = documents(spark, [(0, junk(0)), (1, generate_text(1, 80))])
    assert (
        QualityClassifier.fit(
            docs_df, make_df(spark, [(0, 0), (1, 1)], "doc_id long, quality int")
        ).n_examples
        == 2
    )
    assert broadcasts and not any(
        broadcast._jbroadcast.isValid() for broadcast in broadcasts
    )
