"""Reference implementations of the tag and listing pagination queries."""

import json
from collections import defaultdict
from datetime import timedelta
from itertools import pairwise

from tests.brute_force.values import (
    current_apps,
    distinct,
    expected,
    grouped,
    parse_ids,
    load,
    get_manifest_ids,
    get_json_field,
)


def get_latest_tags(tables):
    newest_first = sorted(
        tables.tag_responses,
        key=lambda row: (row["fetched_at"], row["fetch_id"]),
        reverse=True,
    )
    tag_arrays = (
        get_json_field(load(row["body"]), "tags", list) for row in newest_first
    )
    return next((tags for tags in tag_arrays if tags is not None), None)


@expected
def tag_snapshot_job(tables):
    tag_objects = [
        tag for tag in get_latest_tags(tables) or [] if isinstance(tag, dict)
    ]
    return [(get_json_field(tag, "tagid", int), tag.get("name")) for tag in tag_objects]


def listing_pages(tables):
    return [
        row
        | {
            "appids": (
                get_json_field(load(row["body"]), "appids", list)
                if row["status"] == 200
                else None
            )
        }
        for row in distinct(tables.listing_responses, "run_id", "tagid", "page_no")
    ]


def valid_listing_pages(tables):
    for pages in grouped(listing_pages(tables), "run_id", "tagid").values():
        for page in sorted(pages, key=lambda page: page["page_no"]):
            if page["appids"] == []:
                break
            if page["appids"]:
                yield page


def collect_app_ids(pages):
    return {appid for page in pages for appid in parse_ids(page["appids"])}


def collect_sightings(pages):
    sightings_by_app = defaultdict(list)
    for page in pages:
        for appid in parse_ids(page["appids"]):
            sightings_by_app[appid].append((page["fetched_at"], page["tagid"]))
    return sightings_by_app


@expected
def listing_landing_job(tables):
    known_tags = {row["tagid"] for row in tables.store_tags}
    files = {}
    for page in sorted(valid_listing_pages(tables), key=lambda page: page["run_id"]):
        id_strings = [
            item if item is None or isinstance(item, str) else json.dumps(item)
            for item in page["appids"]
        ]
        files[page["tagid"], page["page_no"]] = (page["run_id"], id_strings)
    return [(*key, *content) for key, content in files.items() if key[0] in known_tags]


@expected
def discover_apps_job(tables):
    tags = {tagid for tagid, _ in tag_snapshot_job(tables)}
    done_ids = get_manifest_ids(tables, "done")
    by_app = collect_sightings(
        page for page in valid_listing_pages(tables) if page["tagid"] in tags
    )
    return [
        (appid, len({tag for _, tag in sightings}), appid not in done_ids)
        for appid, sightings in by_app.items()
    ]


@expected
def listing_walk_status(tables):
    logged_pages = [page for page in listing_pages(tables) if page["page_no"] >= 0]
    for key, pages in grouped(logged_pages, "run_id", "tagid").items():
        ids_by_page = {page["page_no"]: page["appids"] for page in pages}
        end_page = min(
            (page_no for page_no, ids in ids_by_page.items() if ids == []), default=None
        )
        page_range = range(max(ids_by_page) + 1 if end_page is None else end_page)
        valid_pages = [
            ids_by_page[page_no] for page_no in page_range if ids_by_page.get(page_no)
        ]
        n_missing = sum(page_no not in ids_by_page for page_no in page_range)
        n_failed = len(page_range) - len(valid_pages) - n_missing
        is_complete = end_page is not None and not n_failed and not n_missing
        yield *key, end_page, len(valid_pages), n_failed, n_missing, sum(
            map(len, valid_pages)
        ), is_complete


@expected
def plan_listing_retries(tables):
    for tag, pages in grouped(
        (p for p in listing_pages(tables) if p["page_no"] >= 0), "tagid"
    ).items():
        latest_run = max(page["run_id"] for page in pages)
        ids_by_page = {
            page["page_no"]: page["appids"]
            for page in pages
            if page["run_id"] == latest_run
        }
        for page_no in range(max(ids_by_page) + 2):
            if ids_by_page.get(page_no) == []:
                break
            if ids_by_page.get(page_no) or (
                page_no > 0
                and page_no not in ids_by_page
                and page_no - 1 not in ids_by_page
            ):
                continue
            reason = (
                "failed"
                if page_no in ids_by_page
                else "missing" if page_no < max(ids_by_page) else "unfinished"
            )
            n_pages = (
                min(n for n in ids_by_page if n > page_no) - page_no
                if reason == "missing"
                else 1
            )
            query = (
                f"cc=VN&l=english&start={5000 * page_no}&count=5000&flavor=contenthub_all"
                f"&strContentHubType=tags&nContentHubTagID={tag}"
                "&bContentHubDiscountedOnly=False&bAllowDemos=False&return_capsules=True"
            )
            yield latest_run, tag, page_no, n_pages, reason, 5000 * page_no, query


@expected
def listing_churn(tables):
    run_pages = grouped(valid_listing_pages(tables), "tagid", "run_id")
    for tag, rows in grouped(tables.listing_responses, "tagid").items():
        for previous_run, run in pairwise(sorted({row["run_id"] for row in rows})):
            old_ids = collect_app_ids(run_pages[tag, previous_run])
            new_ids = collect_app_ids(run_pages[tag, run])
            yield tag, run, previous_run, len(new_ids - old_ids), len(
                old_ids - new_ids
            ), len(new_ids & old_ids)


@expected
def listing_tag_agreement(tables):
    pages = grouped(valid_listing_pages(tables), "tagid")
    apps = current_apps(tables)
    ids_by_tag = defaultdict(set)
    for app in apps:
        for name in set(app["user_tags"] or []) - {None}:
            ids_by_tag[name.strip().lower()].add(app["appid"])
    catalog_ids = {app["appid"] for app in apps}
    for tag in tables.store_tags:
        listed = collect_app_ids(pages[tag["tagid"]])
        tagged = (
            set() if tag["name"] is None else ids_by_tag[tag["name"].strip().lower()]
        )
        yield tag["tagid"], len(listed), len(tagged), len(listed & tagged), len(
            listed - catalog_ids
        )


@expected
def tag_snapshot_changes(tables):
    if get_latest_tags(tables) is None:
        return
    old_tags = {row["tagid"]: row["name"] for row in tables.store_tags}
    new_tags = {
        tagid: name for tagid, name in tag_snapshot_job(tables) if tagid is not None
    }
    apps = current_apps(tables)
    for tagid in {tagid for tagid, _ in old_tags.items() ^ new_tags.items()}:
        change = (
            "added"
            if tagid not in old_tags
            else "removed" if tagid not in new_tags else "renamed"
        )
        tag_names = {old_tags.get(tagid), new_tags.get(tagid)} - {None}
        n_apps = sum(bool(tag_names & set(app["user_tags"] or [])) for app in apps)
        yield tagid, change, old_tags.get(tagid), new_tags.get(tagid), n_apps


@expected
def stream_new_app_ids(tables):
    known_ids = get_manifest_ids(tables, "all")
    sightings_by_app = collect_sightings(listing_pages(tables))
    return [
        (appid, *min(sightings))
        for appid, sightings in sightings_by_app.items()
        if appid not in known_ids
    ]


@expected
def stream_listing_to_page_lag(tables):
    sightings = collect_sightings(listing_pages(tables))
    for page in distinct(tables.page_responses, "appid", "attempt"):
        fetched_at = page["fetched_at"]
        if times := [
            ts
            for ts, _ in sightings[page["appid"]]
            if fetched_at - timedelta(days=1) <= ts <= fetched_at
        ]:
            yield page["appid"], page["attempt"], min(times), (
                fetched_at - min(times)
            ) // timedelta(seconds=1)
