"""Reference implementations of the store page queries, built on the standard library's HTML parser."""

from functools import cache
from html.parser import HTMLParser
from itertools import accumulate

from tests.brute_force.values import (
    current_apps,
    distinct,
    expected,
    grouped,
    get_manifest_ids,
    get_json_field,
)

VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}
IDENTITY_FIELDS = ["name", "type", "required_age", "dlc_list"]
SECTION_FIELDS = ["about_the_game", "pc_requirements"]
SUMMARY_FIELDS = ["reviewCount", "ratingValue", "bestRating", "worstRating", "status"]
CREDIT_FIELDS = ["release_date", "developers", "publishers"]


class Node:
    """An HTML element. A missing element is falsy, and searching it returns no matches."""

    def __init__(self, tag=None, attributes=(), parent=None, start=0):
        self.tag = tag
        self.parent = parent
        self.start = start
        self.children = []
        self.html = None
        self.attributes = {name: value or "" for name, value in attributes}
        self.classes = self.attributes.get("class", "").split()

    def __bool__(self):
        return self.tag is not None

    def find_all(self, tag, class_name=None, test=bool):
        for child in self.children:
            if isinstance(child, Node):
                if (
                    child.tag == tag
                    and (class_name is None or class_name in child.classes)
                    and test(child)
                ):
                    yield child
                yield from child.find_all(tag, class_name, test)

    def find(self, tag, class_name=None, test=bool):
        return next(self.find_all(tag, class_name, test), Node())

    def sibling(self, tag, test=bool):
        def is_later_sibling(node):
            return node.parent is self.parent and node.start > self.start and test(node)

        return self.parent.find(tag, test=is_later_sibling) if self else self

    def raw_text(self):
        return "".join(
            child.raw_text() if isinstance(child, Node) else child
            for child in self.children
        )

    def text(self):
        return self.raw_text().strip() if self else None

    def links(self):
        return [link.text() for link in self.find_all("a")] if self else None


class TreeBuilder(HTMLParser):
    def __init__(self, source):
        super().__init__()
        self.source, self.root = source, Node("document")
        self.line_starts = [
            0,
            *accumulate(len(line) + 1 for line in source.split("\n")),
        ]
        self.open = [self.root]
        self.feed(
            source + "-->" if source.rfind("<!--") > source.rfind("-->") else source
        )
        self.close()
        for node in self.open:
            node.html = source[node.start :]

    def place(self):
        line, column = self.getpos()
        return self.line_starts[line - 1] + column

    def handle_startendtag(self, tag, attrs):
        node = Node(tag, attrs, self.open[-1], self.place())
        node.html = self.get_starttag_text()
        node.parent.children.append(node)

    def handle_starttag(self, tag, attrs):
        self.handle_startendtag(tag, attrs)
        if tag not in VOID_TAGS:
            self.open.append(self.open[-1].children[-1])

    def handle_endtag(self, tag):
        if any(node.tag == tag for node in self.open):
            while (node := self.open.pop()).tag != tag:
                node.html = self.source[node.start : self.place()]
            node.html = self.source[
                node.start : self.source.index(">", self.place()) + 1
            ]

    def handle_data(self, data):
        if self.open[-1].tag not in ("script", "style"):
            self.open[-1].children.append(data)


def parse_html(html):
    return TreeBuilder(html or "").root


def has_exact_classes(classes):
    return lambda node: node.classes == classes.split()


def has_attribute(name, value):
    return lambda node: node.attributes.get(name) == value


def _extract_identity(page):
    purchase_area = page.find("div", "game_area_purchase")
    age_icon = page.find("div", "game_rating_icon")
    app_type = next(
        (
            kind
            for kind in ("soundtrack", "dlc")
            if purchase_area.find("div", f"game_area_{kind}_bubble")
        ),
        "game",
    )
    dlc_rows = page.find("div", "game_area_dlc_section").find_all(
        "a", "game_area_dlc_row"
    )
    dlc_ids = [row.attributes.get("id") for row in dlc_rows]
    icon_url = age_icon.find("img").attributes.get("src")
    name = page.find("div", "apphub_AppName").text()
    rejection_checks = {
        "no_name": name is None,
        "no_purchase_area": not purchase_area,
        "bad_age_icon": age_icon and icon_url is None,
        "bad_dlc": None in dlc_ids or (dlc_ids and app_type != "game"),
    }
    if reason := next(
        (reason for reason, failed in rejection_checks.items() if failed), None
    ):
        return {"reason": reason, "kind": app_type} | dict.fromkeys(IDENTITY_FIELDS)
    return {
        "reason": None,
        "kind": app_type,
        "name": name,
        "type": app_type,
        "required_age": (
            icon_url.rpartition("/")[2].partition(".png")[0] if age_icon else "0"
        ),
        "dlc_list": (
            [dlc_id.replace("dlc_row_", "") for dlc_id in dlc_ids]
            if app_type == "game"
            else None
        ),
    }


def _extract_price(discounted_blocks, regular_blocks):
    price_nodes = [
        block.find("div", "discount_original_price") for block in discounted_blocks
    ]
    price_nodes += [
        block.find("div", "game_purchase_price") for block in regular_blocks
    ]
    amounts = [node.text().replace("$", "") for node in price_nodes if node]
    return next(("Free" if "Free" in amount else amount for amount in amounts), None)


def _extract_summary(page):
    row = page.find(
        "a", "user_reviews_summary_row", has_attribute("itemprop", "aggregateRating")
    )
    status = page.find(
        "span", "game_review_summary", has_attribute("itemprop", "description")
    )
    pairs = [
        (meta.attributes.get("itemprop"), meta.attributes.get("content"))
        for meta in row.find_all("meta")
    ]
    pairs.append(("status", status.text()))
    summary = dict(pairs) if row and all(None not in pair for pair in pairs) else {}
    return {"n_keys": len(summary) or None} | {
        key: summary.get(key) for key in SUMMARY_FIELDS
    }


@cache
def read_page(html):
    page = parse_html(html)
    block_class = "game_area_purchase_game"
    is_summary_column = has_exact_classes("summary column")
    purchase_blocks = list(page.find_all("div", test=has_exact_classes(block_class)))
    labels = page.find_all("div", test=has_exact_classes("subtitle column"))
    publisher_label = next(
        (label for label in labels if label.raw_text() == "Publisher:"), Node()
    )
    developer_lists = page.find_all("div", test=has_attribute("id", "developers_list"))
    fields = _extract_identity(page) | _extract_summary(page)
    genres = (
        page.find("b", test=lambda node: node.raw_text() == "Genre:")
        .sibling("span")
        .links()
    )
    return fields | {
        "currency": "USD",
        "price": _extract_price(purchase_blocks, purchase_blocks),
        "strict_price": _extract_price(
            [page.find("div", f"{block_class}_wrapper").find("div", block_class)],
            [page.find("div", block_class)],
        ),
        "about_the_game": "".join(
            node.html for node in page.find_all("div", "game_area_description")
        ),
        "pc_requirements": page.find(
            "div", test=has_exact_classes("game_page_autocollapse sys_reqs")
        ).html,
        "release_date": page.find("div", "release_date").find("div", "date").text(),
        "developers": next(filter(is_summary_column, developer_lists), Node()).links(),
        "publishers": publisher_label.sibling("div", is_summary_column).links(),
        "shown_genres": genres,
        "genres": None if fields["kind"] == "soundtrack" else genres,
        "user_tags": page.find(
            "div", test=has_exact_classes("glance_tags popular_tags")
        ).links(),
    }


def read_responses(tables):
    rows = sorted(
        distinct(tables.page_responses, "appid", "attempt"),
        key=lambda row: row["attempt"],
    )
    return [row | read_page(row["html"]) for row in rows]


def accepted_pages(tables):
    return [page for page in read_responses(tables) if not page["reason"]]


def first_accepted_pages(tables):
    return {page["appid"]: page for page in distinct(accepted_pages(tables), "appid")}


def _select_fields(pages, *fields):
    return [[page[field] for field in ("appid", "attempt", *fields)] for page in pages]


@expected
def extract_app_identity(tables):
    return _select_fields(read_responses(tables), "reason", *IDENTITY_FIELDS)


@expected
def extract_prices(tables):
    return _select_fields(read_responses(tables), "price", "strict_price")


@expected
def extract_html_sections(tables):
    return _select_fields(read_responses(tables), *SECTION_FIELDS)


@expected
def extract_review_summary(tables):
    return _select_fields(read_responses(tables), "n_keys", *SUMMARY_FIELDS)


@expected
def extract_release_and_credits(tables):
    return _select_fields(read_responses(tables), *CREDIT_FIELDS)


@expected
def extract_genres_and_tags(tables):
    return _select_fields(read_responses(tables), "genres", "user_tags")


@expected
def extract_by_profile(tables):
    for row in tables.pages:
        page = parse_html(row["html"])
        texts = (
            page.find("h1").text(),
            page.find("html").attributes.get("lang"),
            page.find("div", "ad").text(),
        )
        yield row["page_id"], *texts, page.find("nav").links(), page.find(
            "article"
        ).html


@expected
def catalog_job(tables):
    pending_ids = get_manifest_ids(tables, "all") - get_manifest_ids(tables, "done")
    pages = [
        page
        for appid, page in first_accepted_pages(tables).items()
        if appid in pending_ids
    ]
    return _select_fields(
        pages,
        *IDENTITY_FIELDS,
        "currency",
        "price",
        *SECTION_FIELDS,
        *SUMMARY_FIELDS,
        *CREDIT_FIELDS,
        "genres",
        "user_tags",
    )


@expected
def stream_catalog_ingest(tables):
    done_ids = get_manifest_ids(tables, "done")
    pages = [
        page
        for appid, page in first_accepted_pages(tables).items()
        if appid not in done_ids
    ]
    return _select_fields(pages, "name", "type", "dlc_list", "price")


@expected
def catalog_upsert(tables):
    records = {}
    for app in current_apps(tables):
        price = get_json_field(app["price_overview"], "original_price")
        records[app["appid"]] = (
            "kept",
            app["name"],
            app["type"],
            price,
            app["crawled_at"],
        )
    for appid, pages in grouped(accepted_pages(tables), "appid").items():
        latest = max(pages, key=lambda page: (page["fetched_at"], page["attempt"]))
        if appid not in records or latest["fetched_at"] > records[appid][-1]:
            action = "updated" if appid in records else "inserted"
            records[appid] = (
                action,
                latest["name"],
                latest["type"],
                latest["price"],
                latest["fetched_at"],
            )
    return [(appid, *record) for appid, record in records.items()]


@expected
def plan_page_requests(tables):
    attempts_by_app = grouped(read_responses(tables), "appid")
    for appid in (
        get_manifest_ids(tables, "all")
        - get_manifest_ids(tables, "done")
        - set(first_accepted_pages(tables))
    ):
        last_attempt = (
            attempts_by_app[appid][-1]
            if attempts_by_app[appid]
            else {"attempt": 0, "reason": None}
        )
        yield appid, f"https://store.example/app/{appid}/?cc=US", last_attempt[
            "attempt"
        ] + 1, last_attempt["reason"]


@expected
def page_layout_drift(tables):
    monitored_fields = {
        "original_price": "price",
        "user_review": "status",
        "user_tags": "user_tags",
    }
    prior_pages = []
    pages_by_day = grouped(
        (page | {"day": page["fetched_at"].date()} for page in accepted_pages(tables)),
        "day",
    )
    for day, pages in sorted(pages_by_day.items()):
        for field, key in (
            monitored_fields | {name: name for name in CREDIT_FIELDS}
        ).items():
            n_missing = sum(page[key] is None for page in pages)
            prior_null_rate = (
                sum(page[key] is None for page in prior_pages) / len(prior_pages)
                if prior_pages
                else None
            )
            yield day, field, len(pages), n_missing, n_missing / len(
                pages
            ), prior_null_rate
        prior_pages += pages
