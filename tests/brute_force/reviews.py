"""Reference implementations of the queries over review API responses and JSON Lines review records."""

from collections import Counter
from datetime import datetime, timedelta
from itertools import count
from types import SimpleNamespace
from urllib.parse import quote

from tests.brute_force.listings import discover_apps_job
from tests.brute_force.pages import first_accepted_pages
from tests.brute_force.values import (
    distinct,
    expected,
    grouped,
    is_english,
    load,
    get_manifest_ids,
    get_json_field,
    to_id,
    to_price,
)
from tests.support import canonical

JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    list: "array",
    dict: "object",
}


def successful_responses(rows):
    return [row for row in rows if row["status"] is not None and row["status"] < 400]


def _process_page(state, attempts, quota):
    responses = [
        row for row in successful_responses(attempts) if 1 <= row["attempt"] <= 5
    ]
    if not responses:
        return "failed_request" if attempts else "missing_page"
    response = min(responses, key=lambda row: row["attempt"])
    body = load(response["body"])
    reviews = get_json_field(body, "reviews", list)
    cursor = get_json_field(body, "cursor", str)
    if reviews is None or cursor is None:
        return "bad_body"
    texts = [get_json_field(review, "review", str) for review in reviews]
    if None in texts:
        return "no_text"
    state.n_seen, state.cursor = state.n_seen + len(texts), cursor
    state.kept += filter(is_english, texts)
    stop_conditions = {
        "empty": not texts,
        "quota": len(state.kept) >= quota,
        "same_cursor": cursor == response["sent_cursor"],
    }
    state.finished = any(stop_conditions.values())
    return next(
        (outcome for outcome, is_met in stop_conditions.items() if is_met), None
    )


def walk_app(rows, quota=100):
    attempts_by_page = grouped(rows, "page_no")
    state = SimpleNamespace(n_seen=0, kept=[], cursor="*", finished=False)
    for page_no in count():
        state.last_page, state.outcome = page_no, _process_page(
            state, attempts_by_page[page_no], quota
        )
        if state.outcome:
            return state


def walk_apps(tables, appids):
    responses_by_app = grouped(tables.review_responses, "appid")
    return {appid: walk_app(responses_by_app[appid]) for appid in appids}


def pending_walks(tables):
    return walk_apps(
        tables, get_manifest_ids(tables, "done") - get_manifest_ids(tables, "reviewed")
    ).items()


@expected
def review_walk_status(tables):
    for appid, state in walk_apps(
        tables, {row["appid"] for row in tables.review_responses}
    ).items():
        yield appid, state.outcome, state.finished, state.last_page, state.n_seen, len(
            state.kept
        )


@expected
def review_job(tables):
    return [
        (appid, state.last_page + 1, len(state.kept), state.kept)
        for appid, state in pending_walks(tables)
        if state.finished
    ]


@expected
def stream_review_collection(tables):
    return [
        (appid, state.outcome, len(state.kept), state.kept)
        for appid, state in pending_walks(tables)
        if state.finished
    ]


@expected
def plan_review_requests(tables):
    query_string = (
        "json=1&num_per_page=100&filter=recent&language=english&review_type=all"
    )
    for appid, state in pending_walks(tables):
        if not state.finished:
            url = f"https://store.example/appreviews/{appid}?{query_string}&cursor={quote(state.cursor)}"
            yield appid, state.last_page, state.cursor, url


@expected
def crawl_to_lake_job(tables):
    pages_by_app = first_accepted_pages(tables)
    for appid, state in walk_apps(
        tables, [row[0] for row in discover_apps_job(tables)]
    ).items():
        if page := pages_by_app.get(appid):
            stage, n_reviews = (
                ("reviewed", len(state.kept)) if state.finished else ("cataloged", None)
            )
            yield appid, stage, page["name"], page["type"], to_price(
                page["price"]
            ), n_reviews
        else:
            yield appid, "listed", None, None, None, None


@expected
def unpack_review_pages(tables):
    for row in distinct(
        successful_responses(tables.review_responses), "appid", "page_no", "attempt"
    ):
        request_key = (row["appid"], row["page_no"], row["attempt"])
        body = load(row["body"])
        reviews = get_json_field(body, "reviews", list)
        cursor = get_json_field(body, "cursor", str)
        if reviews is None or cursor is None:
            yield *request_key, -1, "broken", None, None, None
        elif not reviews:
            yield *request_key, -1, "empty", cursor, None, None
        else:
            for pos, review in enumerate(reviews):
                yield *request_key, pos, "ok", cursor, get_json_field(
                    review, "review", str
                ), canonical(review)


@expected
def follow_cursor_chains(tables):
    for appid, rows in grouped(
        successful_responses(tables.review_responses), "appid"
    ).items():
        links, visited, cursor = {}, set(), "*"
        for row in sorted(rows, key=lambda row: (row["page_no"], row["attempt"])):
            if (
                next_cursor := get_json_field(load(row["body"]), "cursor", str)
            ) is not None:
                links.setdefault(row["sent_cursor"], (row["page_no"], next_cursor))
        while cursor in links and cursor not in visited:
            visited.add(cursor)
            page_no, next_cursor = links[cursor]
            yield appid, len(visited) - 1, cursor, page_no, next_cursor in visited
            cursor = next_cursor


def valid_lines(tables):
    for row in sorted(tables.review_lines, key=lambda row: row["line_id"]):
        if (record := load(row["line_text"])) is not None:
            yield to_id(record.get("appid")), get_json_field(record, "reviews", list)


@expected
def publish_reviews_job(tables):
    for appid, reviews in valid_lines(tables):
        if reviews is None:
            yield appid, None, None, None
        else:
            texts = [get_json_field(review, "review", str) for review in reviews]
            yield appid, len(reviews), texts, list(map(canonical, reviews))


@expected
def review_fact_table(tables):
    facts = {}
    for appid, reviews in valid_lines(tables):
        for review in reviews or []:
            review_id, epoch_seconds = to_id(
                get_json_field(review, "review_id")
            ), to_id(get_json_field(review, "created_at"))
            if appid is not None and review_id is not None:
                author = review.get("author")
                has_valid_timestamp = (
                    epoch_seconds is not None and epoch_seconds < 253402300800
                )
                facts[review_id] = (
                    appid,
                    to_id(get_json_field(author, "author_id")),
                    to_id(get_json_field(author, "playtime_minutes")),
                    to_id(review.get("votes_up")),
                    get_json_field(review, "review", str),
                    get_json_field(review, "voted_up", bool),
                    (
                        datetime(1970, 1, 1) + timedelta(seconds=epoch_seconds)
                        if has_valid_timestamp
                        else None
                    ),
                )
    return [(review_id, *fact) for review_id, fact in facts.items()]


@expected
def repair_ledgers(tables):
    stored_ids_by_manifest = {
        "done": {row["appid"] for row in tables.app_contents},
        "reviewed": {
            appid for appid, reviews in valid_lines(tables) if reviews is not None
        }
        - {None},
    }
    for manifest, stored_ids in stored_ids_by_manifest.items():
        for appid in stored_ids ^ get_manifest_ids(tables, manifest):
            yield manifest, appid, "unrecorded" if appid in stored_ids else "lost"


def _key_paths(obj, prefix=""):
    for key, value in obj.items():
        yield prefix + key, JSON_TYPES.get(type(value), "null")
        if isinstance(value, dict):
            yield from _key_paths(value, f"{prefix}{key}.")


@expected
def review_key_profile(tables):
    objects = [
        item
        for _, reviews in valid_lines(tables)
        for item in reviews or []
        if isinstance(item, dict)
    ]
    counts = Counter(
        path_and_type for review in objects for path_and_type in set(_key_paths(review))
    )
    return [
        (*path_and_type, n, n / len(objects)) for path_and_type, n in counts.items()
    ]
