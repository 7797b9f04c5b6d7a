"""Invariants and accuracy bounds for approximate queries and models, checked against the input tables."""

import math
from collections import Counter, defaultdict
from itertools import combinations, islice, pairwise
from statistics import fmean, median

import numpy as np
import pytest

from tests.brute_force.listings import listing_pages
from tests.brute_force.values import (
    current_apps,
    current_reviews,
    grouped,
    parse_ids,
    is_english,
    get_json_field,
    names,
    to_price,
    words,
)
from tests.support import assert_same_rows

GUARANTEES = {}


def guarantee(function):
    """Register a function that validates the output rows of the query with the same name."""
    GUARANTEES[function.__name__] = function
    return function


def _check_distinct_counts(rows, ids_by_group):
    assert_same_rows(
        [row[:-1] for row in rows],
        [(*key, len(ids)) for key, ids in ids_by_group.items()],
    )
    for row in rows:
        exact_count = len(set(ids_by_group[row[:-2]]))
        assert abs(row[-1] - exact_count) <= max(2, 0.05 * exact_count)


@guarantee
def approx_apps_per_tag(rows, tables):
    ids_by_group = defaultdict(list)
    for page in listing_pages(tables):
        for appid in parse_ids(page["appids"]):
            ids_by_group[(str(page["tagid"]),)].append(appid)
            ids_by_group[("all",)].append(appid)
    _check_distinct_counts(rows, ids_by_group)


@guarantee
def approx_genre_audience(rows, tables):
    genres = {app["appid"]: names(app["genres"]) for app in current_apps(tables)}
    ids_by_group = defaultdict(list)
    for review in current_reviews(tables):
        for genre in (
            genres.get(review["appid"], ()) if review["author_id"] is not None else ()
        ):
            ids_by_group[genre, f"{review['created_at']:%Y-%m}"].append(
                review["author_id"]
            )
            ids_by_group[genre, "all"].append(review["author_id"])
    _check_distinct_counts(rows, ids_by_group)


@guarantee
def approx_playtime_quantiles(rows, tables):
    reviews_with_playtime = [
        review
        for review in current_reviews(tables)
        if review["playtime_minutes"] is not None
    ]
    reviews_by_app = grouped(
        (review for review in reviews_with_playtime if review["playtime_minutes"] >= 0),
        "appid",
    )
    assert_same_rows(
        [row[:2] for row in rows],
        [(appid, len(reviews)) for appid, reviews in reviews_by_app.items()],
    )
    for appid, n, *estimates in rows:
        playtimes = sorted(
            review["playtime_minutes"] for review in reviews_by_app[appid]
        )
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert (
                estimate
                in playtimes[
                    max(math.floor((quantile - 0.01) * n) - 1, 0) : math.ceil(
                        (quantile + 0.01) * n
                    )
                ]
            )


@guarantee
def approx_complaint_phrases(rows, tables):
    texts = [
        review["review"] or ""
        for review in current_reviews(tables)
        if review["voted_up"] is False
    ]
    counts = Counter(
        " ".join(bigram) for text in texts for bigram in pairwise(words(text))
    )
    total = counts.total()
    assert {phrase for phrase, n in counts.items() if n >= 0.002 * total} <= {
        row.phrase for row in rows
    }
    assert all(row.n_uses == counts[row.phrase] >= 0.0015 * total for row in rows)


def _get_game_tag_sets(tables):
    games = [app for app in current_apps(tables) if app["type"] == "game"]
    return {
        app["appid"]: frozenset(tags)
        for app in games
        if (tags := names(app["user_tags"]))
    }


def check_nearest_sets(rows, sets, k, min_similarity, min_recall=1):
    assert len({row[:2] for row in rows}) == len(rows) and {
        row[0] for row in rows
    } <= set(sets)
    neighbors = grouped(rows, 0)
    n_expected = 0
    n_hits = 0
    for item, item_set in sets.items():
        jaccard = {
            other: len(item_set & other_set) / len(item_set | other_set)
            for other, other_set in sets.items()
            if other != item
        }
        assert (
            all(row[2] == jaccard[row[1]] >= min_similarity for row in neighbors[item])
            and len(neighbors[item]) <= k
        )
        top_k = sorted(value for value in jaccard.values() if value >= min_similarity)[
            -k:
        ]
        n_expected += len(top_k)
        n_hits += (Counter(row[2] for row in neighbors[item]) & Counter(top_k)).total()
    assert n_hits >= min_recall * n_expected


@guarantee
def similar_games_by_tags(rows, tables):
    check_nearest_sets(rows, _get_game_tag_sets(tables), 5, 0.4)


def check_communities(rows, edges, tolerance):
    community = {node: label for node, _, label in rows}
    degree = Counter()
    volume = Counter()
    weight_to_community = Counter()
    weight_between = Counter()
    for edge, weight in edges.items():
        for node, neighbor in (edge, edge[::-1]):
            degree[node] += weight
            volume[community[node]] += weight
            weight_to_community[node, community[neighbor]] += weight
            weight_between[community[node], community[neighbor]] += weight
    assert_same_rows([row[:2] for row in rows], degree.items())
    assert all(
        label == min(row[0] for row in members)
        for label, members in grouped(rows, 2).items()
    )
    total = degree.total()
    for left, right in combinations(volume, 2):
        assert (
            2
            * (weight_between[left, right] - volume[left] * volume[right] / total)
            / total
            <= tolerance
        )
    for node, current in community.items():
        stay_gain = (
            weight_to_community[node, current]
            - degree[node] * (volume[current] - degree[node]) / total
        )
        move_gains = [
            weight_to_community[node, target] - degree[node] * volume[target] / total
            for target in set(volume) - {current}
        ]
        assert 2 * (max([0, *move_gains]) - stay_gain) / total <= tolerance


@guarantee
def tag_communities(rows, tables):
    tag_lists = [sorted(names(app["user_tags"])) for app in current_apps(tables)]
    check_communities(
        rows,
        Counter(pair for tags in tag_lists for pair in combinations(tags, 2)),
        0.001,
    )


def _check_classifier(rows, min_held_out):
    train_label_counts = Counter(
        label for _, held_out, label, _ in rows if not held_out and label is not None
    )
    assert {row[3] for row in rows} <= {*train_label_counts, None}
    test_pairs = [
        (label, predicted)
        for _, held_out, label, predicted in rows
        if held_out and label is not None
    ]
    if len(test_pairs) >= min_held_out:
        majority_label = train_label_counts.most_common(1)[0][0]
        assert 2 * sum(label != predicted for label, predicted in test_pairs) <= sum(
            label != majority_label for label, _ in test_pairs
        )
    return bool(train_label_counts)


def _check_consistent_outputs(rows, inputs, column):
    assert len({(inputs[row[0]], row[column]) for row in rows}) == len(
        {inputs[row[0]] for row in rows}
    )


@guarantee
def learn_review_language(rows, tables):
    reviews = [
        review for review in current_reviews(tables) if len(review["review"] or "") > 10
    ]
    texts = {review["review_id"]: review["review"] for review in reviews}
    expected_rows = [
        (review["review_id"], review["review_id"] % 5 == 0, review["lang"])
        for review in reviews
    ]
    assert_same_rows([row[:3] for row in rows], expected_rows)
    if _check_classifier(rows, 500):
        assert all(
            (row.predicted_lang is None) == (not words(texts[row.review_id]))
            for row in rows
        )
    _check_consistent_outputs(rows, texts, "predicted_lang")


@guarantee
def learn_review_verdict(rows, tables):
    reviews = [
        review for review in current_reviews(tables) if is_english(review["review"])
    ]
    expected_rows = [
        (review["review_id"], review["review_id"] % 5 == 0, review["voted_up"])
        for review in reviews
    ]
    assert_same_rows([row[:3] for row in rows], expected_rows)
    assert all(0 <= row.p_up <= 1 for row in rows)
    _check_consistent_outputs(
        rows, {review["review_id"]: review["review"] for review in reviews}, "p_up"
    )
    pos_scores, neg_scores = (
        [row.p_up for row in rows if row.held_out and row.voted_up is label]
        for label in (True, False)
    )
    if len(pos_scores) + len(neg_scores) >= 500:
        assert (
            np.sign(np.subtract.outer(pos_scores, neg_scores)).mean() + 1
        ) / 2 >= 0.8


@guarantee
def predict_main_genre(rows, tables):
    genres = {
        app["appid"]: (app["genres"] or [None])[0] or None
        for app in current_apps(tables)
    }
    assert_same_rows(
        [row[:3] for row in rows],
        [(appid, appid % 5 == 0, genres[appid]) for appid in genres],
    )
    if _check_classifier(rows, 50):
        assert all(row.predicted_genre for row in rows)


@guarantee
def estimate_list_price(rows, tables):
    apps = current_apps(tables)
    prices = {
        app["appid"]: to_price(get_json_field(app["price_overview"], "original_price"))
        for app in apps
    }
    assert_same_rows(
        [row[:3] for row in rows],
        [(appid, appid % 5 == 0, prices[appid]) for appid in prices],
    )
    train_prices = [row.price for row in rows if row.price and not row.held_out]
    assert all(
        row.estimate > 0 if train_prices else row.estimate is None for row in rows
    )
    if len(test_rows := [row for row in rows if row.price and row.held_out]) >= 50:
        median_price = median(train_prices)
        baseline_error = fmean(
            abs(math.log(median_price / row.price)) for row in test_rows
        )
        assert (
            fmean(abs(math.log(row.estimate / row.price)) for row in test_rows)
            <= 0.8 * baseline_error
        )


@guarantee
def segment_games(rows, tables):
    tag_sets = _get_game_tag_sets(tables)
    assert_same_rows(
        [row[:2] for row in rows],
        [(appid, len(tags)) for appid, tags in tag_sets.items()],
    )
    if not rows:
        return
    _check_consistent_outputs(rows, tag_sets, "segment")
    assert {row.segment for row in rows} <= set(range(12))
    all_tags = sorted(frozenset.union(*tag_sets.values()))
    vectors = np.array(
        [
            [(tag in tag_sets[row.appid]) / math.sqrt(row.n_tags) for tag in all_tags]
            for row in rows
        ]
    )
    segments = np.unique([row.segment for row in rows], return_inverse=True)[1]
    centroids = [
        vectors[segments == segment].mean(axis=0)
        for segment in range(segments.max() + 1)
    ]
    distances = np.array(
        [np.linalg.norm(vectors - centroid, axis=1) for centroid in centroids]
    )
    assigned_distances = distances[segments, np.arange(len(rows))]
    assert np.allclose(
        assigned_distances, [row.distance for row in rows], rtol=0, atol=1e-6
    )
    assert np.mean(assigned_distances <= distances.min(axis=0) + 1e-9) >= 0.9
    assert (assigned_distances**2).sum() <= 0.9 * (
        (vectors - vectors.mean(axis=0)) ** 2
    ).sum() + 1e-12


@guarantee
def recommend_apps(rows, tables):
    seen_apps, upvoters, test_positives = defaultdict(set), defaultdict(set), []
    for review in current_reviews(tables):
        author, appid, held_out = (
            review["author_id"],
            review["appid"],
            review["review_id"] % 5 == 0,
        )
        if author is not None and not held_out:
            seen_apps[author].add(appid)
            if review["voted_up"]:
                upvoters[appid].add(author)
        elif review["voted_up"]:
            test_positives.append((author, appid))
    apps_by_popularity = sorted(
        upvoters, key=lambda appid: (-len(upvoters[appid]), appid)
    )
    recs_by_author = grouped(sorted(rows), "author_id")
    baseline_pairs = set()
    assert set(recs_by_author) == set().union(*upvoters.values())
    for author, recs in recs_by_author.items():
        baseline_recs = list(
            islice(
                (
                    appid
                    for appid in apps_by_popularity
                    if appid not in seen_apps[author]
                ),
                10,
            )
        )
        baseline_pairs.update((author, appid) for appid in baseline_recs)
        assert [row.place for row in recs] == list(range(1, len(baseline_recs) + 1))
        assert len(
            {row.appid for row in recs if row.appid in upvoters} - seen_apps[author]
        ) == len(baseline_recs)
        assert all(first.score >= second.score for first, second in pairwise(recs))
    if (
        len(
            test_positives := [
                pair for pair in test_positives if pair[0] in recs_by_author
            ]
        )
        >= 300
    ):
        recommended_pairs = {(row.author_id, row.appid) for row in rows}
        assert sum(pair in recommended_pairs for pair in test_positives) >= 1.2 * sum(
            pair in baseline_pairs for pair in test_positives
        )


@guarantee
def review_topics(rows, tables):
    english_reviews = [
        review for review in current_reviews(tables) if is_english(review["review"])
    ]
    expected_keys = {
        (review["appid"], review["voted_up"])
        for review in english_reviews
        if review["voted_up"] is not None
    }
    share_totals = Counter()
    for row in rows:
        for voted_up, share in (
            (True, row.praised_share),
            (False, row.criticised_share),
        ):
            if share is not None:
                share_totals[row.appid, voted_up] += share
    assert set(share_totals) == expected_keys
    assert {row.appid for row in rows} == {
        review["appid"] for review in english_reviews
    }
    assert all(total == pytest.approx(1) for total in share_totals.values())
