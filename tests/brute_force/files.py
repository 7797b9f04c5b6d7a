"""Reference implementations of the jobs that read the crawlers' directories."""

import re
from collections import defaultdict

from tests.brute_force.pages import CREDIT_FIELDS, IDENTITY_FIELDS, read_page
from tests.brute_force.values import expected, load, get_json_field
from tests.support import canonical


def match_files(tables, pattern):
    for row in tables.bucket_files:
        if match := re.fullmatch(pattern, row["file_path"]):
            yield *match.groups(), row["file_text"]


def parse_array_ids(text):
    return {str(item) for item in load(text, list) or [] if type(item) in (int, str)}


@expected
def app_id_union_job(tables):
    tags_by_app = defaultdict(list)
    for tag, text in match_files(tables, "raw/appids/([^/]+)/[^/]+"):
        for appid in parse_array_ids(text):
            tags_by_app[appid].append(tag)
    return [(appid, len(set(tags)), len(tags)) for appid, tags in tags_by_app.items()]


@expected
def saved_pages_strict_job(tables):
    required = {field: f"no_{field}" for field in CREDIT_FIELDS} | {
        "shown_genres": "no_genres",
        "user_tags": "no_tags",
    }
    for appid, html in match_files(tables, r"databucket/([^/]*)\.html"):
        page = read_page(html)
        reason = page["reason"] or next(
            (error for field, error in required.items() if page[field] is None), None
        )
        yield appid, reason, *(
            None if reason else page[field]
            for field in [*IDENTITY_FIELDS, "strict_price", *required]
        )


@expected
def compact_documents_job(tables):
    for appid, text in match_files(tables, r"databucket/([^/]*)\.json"):
        if (document := load(text)) is not None:
            yield appid, canonical(document), len(document), get_json_field(
                document, "name", str
            )


@expected
def read_id_manifests(tables):
    flag_index = {
        "all_appids.json": 0,
        "appids.txt": 0,
        "done_appids.txt": 1,
        "resumable_app_review.txt": 2,
    }
    flags = defaultdict(lambda: [False] * 3)
    for batch, name, text in match_files(tables, "processed/appids/([^/]+)/([^/]+)"):
        ids = (
            parse_array_ids(text)
            if name.endswith(".json")
            else {line.strip() for line in text.split("\n")} - {""}
        )
        for appid in ids if name in flag_index else ():
            flags[batch, appid][flag_index[name]] = True
    return [(*key, *status) for key, status in flags.items()]
