"""Free-text fields of the catalog, and the graphs."""

import calendar
import html
import re
from collections import Counter, defaultdict
from datetime import date
from functools import cache
from itertools import pairwise

from tests.brute_force.values import (
    current_apps,
    current_reviews,
    expected,
    grouped,
    parse_ids,
    names,
)


@cache
def _spellings(year):
    """Every way to write a period of one year."""
    found = {f"{year}": (date(year, 1, 1), "year")}
    found |= {
        f"q{quarter} {year}": (date(year, 3 * quarter - 2, 1), "quarter")
        for quarter in range(1, 5)
    }
    for month in range(1, 13):
        for name in (
            calendar.month_name[month].lower(),
            calendar.month_abbr[month].lower(),
        ):
            found[f"{name} {year}"] = date(year, month, 1), "month"
            for day in range(1, calendar.monthrange(year, month)[1] + 1):
                for text in (
                    f"{name} {day}",
                    f"{name} {day:02}",
                    f"{day} {name}",
                    f"{day:02} {name}",
                ):
                    found[f"{text}, {year}"] = date(year, month, day), "day"
    return found


def release_date(text):
    year = re.search(r"(19|20)[0-9]{2}\Z", text or "")
    return (year and _spellings(int(year[0])).get(text.lower())) or (None, "unknown")


@expected
def parse_release_dates(tables):
    for app in current_apps(tables):
        day, grain = release_date(app["release_date"])
        yield app["appid"], day, grain, day and day > app["crawled_at"].date()


@expected
def release_calendar(tables):
    years, cells = Counter(), Counter()
    for app in current_apps(tables):
        if app["type"] == "game" and (day := release_date(app["release_date"])[0]):
            years[day.year] += 1
            cells.update((day.year, genre) for genre in names(app["genres"]))
    for (year, genre), n in cells.items():
        yield year, genre, n, n / years[year], n - cells[year - 1, genre]


def html_to_text(fragment):
    hidden = [r"<!--.*?-->", r"<script\b.*?</script\s*>", r"<style\b.*?</style\s*>"]
    markup = "|".join([*hidden, r"<(!--|script\b|style\b).*", r"<[a-z/].*?>"])
    return " ".join(
        html.unescape(re.sub(markup, " ", fragment, flags=re.A | re.I | re.S)).split()
    )


@expected
def description_plain_text(tables):
    for app in current_apps(tables):
        text = (
            None
            if app["about_the_game"] is None
            else html_to_text(app["about_the_game"])
        )
        yield app["appid"], text, None if text is None else len(text.split())


@expected
def system_requirements_table(tables):
    def megabytes(section, label):
        amount = re.match(
            r" ?([0-9]+(?:\.[0-9]+)?) ?(mb|gb)", section.partition(label)[2]
        )
        return amount and float(amount[1]) * {"mb": 1, "gb": 1024}[amount[2]]

    for app in current_apps(tables):
        sections = (
            html_to_text(app["pc_requirements"] or "")
            .lower()
            .partition("recommended:")[::2]
        )
        yield app["appid"], *(
            megabytes(part, label)
            for part in sections
            for label in ("memory:", "storage:")
        )


def bfs_distances(neighbours, start):
    found, queue = {start: 0}, [start]
    for node in queue:
        for other in neighbours.get(node, ()):
            if other not in found:
                found[other] = found[node] + 1
                queue.append(other)
    return found


@expected
def dlc_crawl_frontier(tables):
    links = {app["appid"]: parse_ids(app["dlc_list"]) for app in current_apps(tables)}
    for appid in links:
        yield from (
            (appid, other, n, other in links)
            for other, n in bfs_distances(links, appid).items()
            if n
        )


@expected
def studio_networks(tables):
    teams = [
        names(app["developers"]) | names(app["publishers"])
        for app in current_apps(tables)
    ]
    partners = defaultdict(set)
    for team in teams:
        for studio in team:
            partners[studio] |= team
    unplaced = set(partners)
    while unplaced:
        network = set(bfs_distances(partners, unplaced.pop()))
        unplaced -= network
        summary = (
            min(network),
            len(network),
            sum(bool(team & network) for team in teams),
        )
        yield from ((studio, *summary) for studio in network)


@expected
def app_influence_rank(tables):
    reviews = sorted(
        current_reviews(tables), key=lambda row: (row["created_at"], row["review_id"])
    )
    apps = {review["appid"] for review in reviews}
    paths = [
        own
        for author, own in grouped(reviews, "author_id").items()
        if author is not None
    ]
    moves = [
        (a["appid"], b["appid"])
        for own in paths
        for a, b in pairwise(own)
        if a["appid"] != b["appid"]
    ]
    departures = Counter(a for a, _ in moves)
    arrivals = Counter(b for _, b in moves)
    scores = {appid: 1 / len(apps) for appid in apps}
    for _ in range(20):
        stranded = sum(
            score for appid, score in scores.items() if not departures[appid]
        )
        updated = {appid: (0.15 + 0.85 * stranded) / len(apps) for appid in apps}
        for source, target in moves:
            updated[target] += 0.85 * scores[source] / departures[source]
        scores = updated
    return [(appid, scores[appid], arrivals[appid]) for appid in apps]
