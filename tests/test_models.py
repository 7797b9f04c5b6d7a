"""Tests for the ML models on synthetic data with known results or no training examples."""

import random
from itertools import islice, product
from string import ascii_lowercase

import pytest

from shelfmill.crawl.review_walks import ReviewPolicy, walk_status
from shelfmill.models import catalog_models, review_models, training
from shelfmill.models.topics import compute_topic_mix
from tests.odd_tables import ENGLISH_TEXT, paginated_review_responses
from tests.support import assert_same_rows, make_input_df


@pytest.mark.parametrize("n_apps", [30, 200])
def test_topics_separate_positive_and_negative_reviews(spark, n_apps):
    rng = random.Random(1)
    terms_by_vote = {
        True: "melody chorus guitar drum tempo concert piano violin".split(),
        False: "crash freeze glitch stutter error patch lag restart".split(),
    }
    rows = [
        {
            "appid": appid,
            "voted_up": voted_up,
            "review": "the " + " and ".join(rng.choices(terms, k=12)),
        }
        for appid in range(n_apps)
        for voted_up, terms in terms_by_vote.items()
    ]
    topic_rows = compute_topic_mix(
        make_input_df(spark, "user_reviews", rows), n_topics=2
    ).collect()
    assert len(topic_rows) == 2 * n_apps
    for row in topic_rows:
        is_positive = row.praised_share > row.criticised_share
        assert set(row.top_terms.split(", ")) == set(terms_by_vote[is_positive])
        assert max(row.praised_share, row.criticised_share) > 0.8


def test_holdout_reviews_are_excluded_from_training(spark):
    review = {"review_id": 5, "lang": "en", "review": ENGLISH_TEXT, "voted_up": True}
    reviews_df = make_input_df(spark, "user_reviews", [review])
    assert_same_rows(
        review_models.detect_languages(reviews_df), [(5, True, "en", None)]
    )
    assert_same_rows(review_models.predict_verdicts(reviews_df), [(5, True, True, 0.5)])


def test_catalog_models_train_on_single_example(spark):
    labeled = {
        "type": "game",
        "genres": ["RPG"],
        "user_tags": ["a"],
        "price_overview": {"original_price": "5"},
    }
    catalog_df = make_input_df(
        spark, "app_contents", [labeled | {"appid": 1}, {"appid": 2}]
    )
    assert {
        row.predicted_genre
        for row in catalog_models.predict_main_genres(catalog_df).collect()
    } == {"RPG"}
    assert [
        row.estimate for row in catalog_models.estimate_prices(catalog_df).collect()
    ] == pytest.approx([5, 5])
    assert_same_rows(catalog_models.segment_games(catalog_df), [(1, 1, 0, 0.0)])


def make_synthetic_words(n):
    return [
        "qz" + "".join(letters)
        for letters in islice(product(ascii_lowercase, repeat=3), n)
    ]


def test_topic_mix_covers_all_apps_with_large_vocabulary(spark):
    terms = make_synthetic_words(8000)
    texts = [" ".join(terms[start : start + 10]) for start in range(0, 8000, 10)] + [
        "it is the"
    ]
    rows = [
        {"appid": appid, "voted_up": True, "review": text}
        for appid, text in enumerate(texts)
    ]
    mix_df = compute_topic_mix(
        make_input_df(
            spark, "user_reviews", [*rows, {"appid": -1, "review": "undecided"}]
        ),
        2,
        passes=1,
    )
    totals = dict(mix_df.groupBy("appid").sum("praised_share").collect())
    assert totals == {-1: None} | dict.fromkeys(range(801), pytest.approx(1))


def test_genre_classifier_handles_high_cardinality_labels(spark):
    genres = make_synthetic_words(300)
    rows = [
        {"appid": n, "genres": [genres[n // 5]], "user_tags": [genres[n // 5], "all"]}
        for n in range(1500)
    ]
    predictions = catalog_models.predict_main_genres(
        make_input_df(spark, "app_contents", rows)
    ).collect()
    assert len(predictions) == 1500 and all(
        row.predicted_genre == row.main_genre for row in predictions
    )


def test_segmentation_uses_tags_beyond_feature_limit(spark, monkeypatch):
    for module in (training, catalog_models):
        monkeypatch.setattr(module, "FEATURE_SLOTS", 16)
    common_tags = make_synthetic_words(16)
    rows = [
        {
            "appid": n,
            "type": "game",
            "user_tags": [*common_tags, f"rare {n}", f"rarer {n}"],
        }
        for n in range(2)
    ]
    segments_df = catalog_models.segment_games(
        make_input_df(spark, "app_contents", rows), n_segments=2
    )
    assert {row.segment for row in segments_df.collect()} == {0, 1}


def test_saved_language_detector_filters_collected_reviews(spark, tmp_path):
    texts = {
        "en": "wonderful puzzles, lovely music",
        "pt": "quebra-cabeças ótimos, música linda",
    }
    rows = [
        {"review_id": n, "lang": lang, "review": texts[lang]}
        for n, lang in enumerate(texts, 1)
    ]
    review_models.detect_languages(
        make_input_df(spark, "user_reviews", rows), save_to=str(tmp_path / "detector")
    )

    page = [
        "lovely, wonderful music",
        "lovely",
        "música ótima e linda",
        "ótimos, ótimos",
        "12345678901",
    ]
    responses_df = make_input_df(
        spark, "review_responses", paginated_review_responses(1, [page, []])
    )
    policies = [
        ReviewPolicy(),
        *(
            ReviewPolicy(lang, language_detector=str(tmp_path / "detector"))
            for lang in texts
        ),
    ]
    assert [
        walk_status(responses_df, policy).first().n_kept for policy in policies
    ] == [0, 1, 2]
