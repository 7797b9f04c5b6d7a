"""Tests for HTML selectors and catalog record extraction. All pages are synthetic."""

import subprocess
import sys
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql import functions as F

from shelfmill.crawl.catalog import build_catalog, conform_catalog
from shelfmill.operators.extraction import apply_profile
from shelfmill.operators.selectors import PAGE, PageReader
from tests.brute_force.pages import parse_html
from tests.odd_tables import STORE_PAGE, edited_page

HTML_FRAGMENTS = [
    "<div>",
    '<div class="x">',
    "<DIV CLASS='y x' title='a>b'>",
    "</div>",
    "<a href=/x/>",
    "</A>",
    "<p>",
    "</p>",
    "<br>",
    "<div/>",
    "<!-- <div class=x> -->",
    "<script>'</div><a>'</script>",
    "text",
    "&amp;",
    " < ",
    "\n",
]


@pytest.mark.parametrize(
    ("html", "selector", "value"),
    [
        ("<p>a<b>b</p>c", PAGE.first("b").html(), "<b>b"),
        ("<p>a</i>b</p>", PAGE.first("p").text(), "ab"),
        ("<p>a<br>b<img src=x>c", PAGE.first("br").text(), ""),
        ("<p>cut <a href='x", PAGE.first("p").text(), "cut "),
        ("<p>&am<!---->p;</p>", PAGE.first("p").text(), "&amp;"),
        ("<script src=x.js><p></script>", PAGE.first("script").attr("SRC"), "x.js"),
        ("<input disabled>", PAGE.first("input").attr("disabled"), ""),
        ("<a id=1></a><a></a>", PAGE.every("a").attr("id"), ["1", None]),
        ("<nav></nav>", PAGE.first("nav").every("a").text(), []),
        ("<a>1</a>", PAGE.first("nav").every("a").text(), None),
        ("<i><i><a>1</a></i></i>", PAGE.every("i").every("a").text(), ["1"]),
        ("<p><b></b></p><i>1</i>", PAGE.first("b").next_sibling("i").text(), None),
        ('<p class="a&#95;b">1</p>', PAGE.first("p", has_class="a_b").text(), "1"),
        ('<p class="b a">1</p>', PAGE.first("p", classes="a b").text(), None),
    ],
)
def test_selector_extracts_expected_value(html, selector, value):
    assert PageReader([selector]).read(html) == [value]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), min_size=5, max_size=30).map("".join))
def test_selectors_match_reference_parser(html):
    root = parse_html(html)
    div_selector = PAGE.first("div", has_class="x")
    expected = {
        PAGE.every("div").html(): [node.html for node in root.find_all("div")],
        PAGE.every("a").text(): [node.raw_text() for node in root.find_all("a")],
        div_selector.first("a").html(): root.find("div", "x").find("a").html,
        div_selector.next_sibling("p").html(): root.find("div", "x").sibling("p").html,
    }
    assert PageReader(expected).read(html) == list(expected.values())


@pytest.mark.parametrize(
    "piece",
    [
        "<div>",
        "<a ",
        '<a b="',
        "<!--",
        "<script ",
        "<p></i>",
        "<a b= ",
        "<style></style ",
    ],
)
def test_pathological_html_parses_in_linear_time(piece):
    start_time = time.process_time()
    PageReader([PAGE.first("div").text()]).read(piece * 100_000)
    assert time.process_time() - start_time < 10


def test_pickled_reader_runs_without_package_installed(tmp_path):
    payload = cloudpickle.dumps((PageReader, [PAGE.first("p").text()]))
    worker_script = (
        "import pickle, sys; sys.modules['shelfmill'] = None;"
        "reader, selectors = pickle.load(sys.stdin.buffer); print(reader(selectors).read('<p>&lt;'))"
    )
    result = subprocess.run(
        [sys.executable, "-c", worker_script],
        input=payload,
        cwd=tmp_path,
        capture_output=True,
    )
    assert result.stdout.strip() == b"['<']", result.stderr


def record(spark, html, strict=False):
    page_df = spark.range(1).select(
        F.lit(10).alias("appid"), F.lit(html).cast("string").alias("html")
    )
    return build_catalog(page_df, ["appid"], strict=strict)


def test_extracts_all_fields_from_complete_page(spark):
    assert record(spark, STORE_PAGE).first().asDict(recursive=True) == {
        "appid": 10,
        "reject_reason": None,
        "name": "Moss & Stone",
        "type": "game",
        "required_age": "m",
        "dlc_list": ["11"],
        "price_overview": {"currency": "USD", "original_price": "19.99"},
        "about_the_game": '<div class="game_area_description"><div>Stack stones.</div></div>',
        "pc_requirements": '<div class="game_page_autocollapse sys_reqs">4 GB RAM</div>',
        "user_review": {
            "reviewCount": "120",
            "ratingValue": "9",
            "bestRating": "10",
            "worstRating": "1",
            "status": "Very Positive",
        },
        "release_date": "Mar 4, 2021",
        "developers": ["Fern Works", "Slate"],
        "publishers": ["Quarry"],
        "genres": ["Indie", "Casual"],
        "user_tags": ["Puzzle", "Relaxing"],
    }


def test_strict_mode_uses_first_offer_and_requires_all_sections(spark):
    assert conform_catalog(
        record(spark, STORE_PAGE, strict=True)
    ).first().price_overview == ("USD", 0.0)
    assert (
        record(spark, edited_page({"Genre:": "Kind:"}), strict=True)
        .first()
        .reject_reason
        == "no_genres"
    )


def test_invalid_utf8_does_not_fail_the_job(spark):
    page_df = spark.range(1).select(
        "id", F.lit(b"<h1> a\xff </h1>").cast("string").alias("source")
    )
    extracted_df = apply_profile(
        page_df, {"heading": PAGE.first("h1").text()}, ["id"], html="source"
    )
    assert extracted_df.collect() == [(0, "a�")]
