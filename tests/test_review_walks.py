"""Test review pagination against a Python reference, using synthetic response logs covering every failure mode."""

import random

import pytest

from shelfmill.crawl import review_walks
from shelfmill.operators import sequences
from tests.brute_force.reviews import walk_app
from tests.brute_force.values import grouped
from tests.odd_tables import ENGLISH_TEXT, at, review_body
from tests.support import assert_same_rows, make_input_df


def random_response(rng, appid, page_no, attempt):
    texts = rng.choices(
        [ENGLISH_TEXT, "nein", None], [20, 20, 1], k=rng.choice([0, *range(1, 5), 3, 2])
    )
    body = review_body(texts, rng.choice("abcdefghijk"))
    return {
        "appid": appid,
        "page_no": page_no,
        "attempt": attempt,
        "sent_cursor": "a",
        "fetched_at": at(0),
        "status": rng.choices([200, 429, None], [12, 2, 1])[0],
        "body": body if rng.random() < 0.97 else body[:-1],
    }


@pytest.mark.parametrize("opening_pages", [2, review_walks.OPENING_PAGES])
def test_pagination_matches_brute_force_across_block_boundaries(
    spark, monkeypatch, opening_pages
):
    monkeypatch.setattr(review_walks, "OPENING_PAGES", opening_pages)
    monkeypatch.setattr(sequences, "BLOCK_ROWS", 2)
    rng = random.Random(11)
    policy = review_walks.ReviewPolicy(quota=6)
    responses = [
        random_response(rng, appid, page_no, attempt)
        for appid in range(300)
        for page_no in rng.sample(range(-1, 9), 9)
        for attempt in rng.sample(range(1, 7), 2)
    ]
    expected = {
        appid: walk_app(rows, policy.quota)
        for appid, rows in grouped(responses, "appid").items()
    }
    assert len({result.outcome for result in expected.values()}) == 7
    assert_same_rows(
        review_walks.walk_status(
            make_input_df(spark, "review_responses", responses), policy
        ),
        [
            (appid, r.outcome, r.finished, r.last_page, r.n_seen, len(r.kept))
            for appid, r in expected.items()
        ],
    )


def test_later_pages_are_read_only_when_pagination_reaches_them(spark):
    defaults = {"attempt": 1, "sent_cursor": "a", "fetched_at": at(0), "status": 200}
    responses = [
        {
            **defaults,
            "appid": appid,
            "page_no": page_no,
            "body": review_body([ENGLISH_TEXT] * per_page, "b"),
        }
        for appid, per_page in [(1, 10), (2, 1)]
        for page_no in range(40)
    ]
    policy = review_walks.ReviewPolicy(quota=30)
    pages_df = review_walks.build_page_summaries(
        make_input_df(spark, "review_responses", responses), policy
    )
    assert_same_rows(
        pages_df.groupBy("appid").count(), [(1, review_walks.OPENING_PAGES), (2, 40)]
    )
    status_df = review_walks.resolve_pagination(pages_df, policy.quota).select(
        "appid", "outcome", "last_page", "n_kept"
    )
    assert_same_rows(status_df, [(1, "quota", 2, 30), (2, "quota", 29, 30)])


@pytest.mark.parametrize(
    ("logged", "last_page", "n_tables"), [([0, 1, 30, 31], 2, 1), ([30, 31], 0, 3)]
)
def test_pages_after_gap_are_not_parsed(
    spark, monkeypatch, logged, last_page, n_tables
):
    materialized_dfs = []
    materialize = review_walks.materialize
    monkeypatch.setattr(
        review_walks,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    defaults = {
        "appid": 1,
        "attempt": 1,
        "sent_cursor": "a",
        "fetched_at": at(0),
        "status": 200,
    }
    responses = [
        {**defaults, "page_no": page_no, "body": review_body([ENGLISH_TEXT], "b")}
        for page_no in logged
    ]
    pages_df = review_walks.build_page_summaries(
        make_input_df(spark, "review_responses", responses)
    )
    assert (
        pages_df.where("page_no >= 30 AND n_seen IS NOT NULL").isEmpty()
        and len(materialized_dfs) == n_tables
    )
    assert_same_rows(
        review_walks.resolve_pagination(pages_df).select("outcome", "last_page"),
        [("missing_page", last_page)],
    )
