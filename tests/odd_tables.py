"""Small input tables covering edge cases. All pages, reviews and malformed bodies are synthetic."""

import json
import random
from datetime import datetime, timedelta

# Shortly before a daylight saving transition skips an hour in the test time zone.
START = datetime(2024, 3, 10, 1, 30, 0, 250)
BIG_ID = 999_999_999_999_999_999
ENGLISH_TEXT = "This is the best of the lot"

STORE_PAGE = """<html><body>
<div class="apphub_AppName">
  Moss &amp; Stone&nbsp;</div>
<div class="game_rating_icon"><img src="https://store.example/ratings/m.png?v=2"></div>
<a class="user_reviews_summary_row" itemprop="aggregateRating">
  <span class="game_review_summary positive" itemprop="description"> Very Positive </span>
  <meta itemprop="reviewCount" content="120"><meta itemprop="ratingValue" content="9">
  <meta itemprop="bestRating" content="10"><meta itemprop="worstRating" content="1">
</a>
<div class="release_date"><div class="date">Mar 4, 2021</div></div>
<div class="summary column" id="developers_list"><a>Fern Works</a>, <a>Slate</a></div>
<div><div class="subtitle column">Publisher:</div><div class="summary column"><a>Quarry</a></div></div>
<div class="glance_tags popular_tags"><a> Puzzle </a><a>Relaxing</a></div>
<div class="game_area_purchase">
  <div class="game_area_purchase_game demo"><div class="game_purchase_price">Free Demo</div></div>
  <div class="game_area_purchase_game_wrapper">
    <div class="game_area_purchase_game"><div class="game_purchase_price"> $19.99 </div></div>
  </div><!--offers-->
</div>
<div class="game_area_dlc_section"><a class="game_area_dlc_row" id="dlc_row_11">Caves</a></div>
<div class="game_area_description"><div>Stack stones.</div></div>
<div class="game_page_autocollapse sys_reqs">4 GB RAM</div>
<div><b>Genre:</b> <span><a>Indie</a>, <a>Casual</a></span></div>
</body></html>"""

_NO_DLC = {"game_area_dlc_section": "other"}
_DISCOUNT_HTML = '<div class="game_area_purchase_game"><div class="discount_original_price">$ 1,299.00</div></div>'
PAGE_EDITS = [
    {},
    {"apphub_AppName": "apphub_appname"},
    {"Moss &amp; Stone&nbsp;": ""},
    {
        "Moss &amp; Stone": "<b>A<!-- x -->&lt;b&gt; &#x1F3AE;</b><script>'</div>'</script> 1 < 2</i>"
    },
    {'<div class="apphub_AppName">': "<DIV data-x='a>b' CLASS=apphub_AppName>"},
    {'"game_area_purchase"': '"purchase"'},
    {"game_rating_icon": "icon"},
    {'<img src="https://store.example/ratings/m.png?v=2">': ""},
    {"<img src=": '<img alt="first"><img src='},
    {"https://store.example/ratings/m.png?v=2": "18.jpg"},
    {' id="dlc_row_11"': ""},
    {"dlc_row_11": "dlc_row_dlc_row_x"},
    {"<!--offers-->": '<div class="game_area_dlc_bubble"></div>'},
    {"<!--offers-->": '<div class="x game_area_dlc_bubble"></div>', **_NO_DLC},
    {
        "<!--offers-->": '<div class="game_area_dlc_bubble game_area_soundtrack_bubble"></div>',
        **_NO_DLC,
    },
    {"</body>": '<div class="game_area_soundtrack_bubble"></div>'},
    {"<!--offers-->": _DISCOUNT_HTML},
    {"$19.99": "Free To Play", "Free Demo": "free"},
    {"$19.99": "", " demo": "_demo"},
    {"game_purchase_price": "price"},
    {' content="120"': ""},
    {
        'itemprop="bestRating"': 'itemprop="ratingValue"',
        'itemprop="worstRating"': 'itemprop="status"',
    },
    {'itemprop="description"': ""},
    {'itemprop="aggregateRating"': ""},
    {"<meta": "<link"},
    {'class="date"': 'class="dated"'},
    {'"summary column" id': '"column summary" id'},
    {"<a>Fern Works</a>, <a>Slate</a>": "nobody"},
    {"Publisher:": "Publisher: "},
    {
        '<div class="summary column"><a>Quarry': '<p><div class="summary column"><a>Quarry'
    },
    {
        "<b>Genre:</b> <span>": "<b>Gen<i>re</i>:</b><br/><i><span><a>No</a></span></i><span>"
    },
    {"Genre:": "Genres:"},
    {"glance_tags popular_tags": "glance_tags\n popular_tags "},
    {"popular_tags": "popular_tags wide"},
    {"<a> Puzzle </a>": "<a> Puzzle "},
    {
        "Stack stones.</div></div>": 'Stack<div class="game_area_description">stones.</div>'
    },
    {"game_area_description": "text", "sys_reqs": "sys_reqs open"},
    {'<div class="game_area_dlc_section">': "<!-- never closed"},
    {
        '<div class="game_page_autocollapse sys_reqs">': '<div class="game_page_autocollapse sys_reqs"/>'
    },
]

INVALID_JSON_OBJECTS = [
    "",
    " ",
    "null",
    "7",
    '"text"',
    "<html>Error</html>",
    "{'a': 1}",
    '{"a": NaN}',
    '{"a": 1,}',
]
EDGE_CASE_JSON_ELEMENTS = [
    None,
    5,
    2.5,
    True,
    "plain",
    '{"review": "inside a string"}',
    [1, {"a": None}],
    {},
]


def at(minutes):
    return START + timedelta(minutes=minutes)


def edited_page(edits):
    page = STORE_PAGE
    for old, new in edits.items():
        assert old in page
        page = page.replace(old, new)
    return page


def store_pages():
    truncated_page = STORE_PAGE[: STORE_PAGE.index("Stack stones.") + 5]
    return [*map(edited_page, PAGE_EDITS), truncated_page, "", "</div></p>plain"]


def malformed_variants(body):
    """Return variants of a valid body that are not a single complete JSON object."""
    return [
        body[:-1],
        body[:-3],
        body + " x",
        body + body,
        f"{body},{body}",
        f"[{body}]",
        body + "]",
    ]


def review_body(texts, cursor):
    return json.dumps(
        {
            "reviews": [{"review": text, "extra": [None]} for text in texts],
            "cursor": cursor,
        }
    )


def paginated_review_responses(appid, pages):
    """Return a successful first-attempt response for each consecutive page of review texts."""
    cursors = ["*", *(f"c {page_number}/+é~*=" for page_number in range(len(pages)))]
    return [
        (
            appid,
            page_number,
            1,
            cursors[page_number],
            at(page_number),
            200,
            review_body(texts, cursors[page_number + 1]),
        )
        for page_number, texts in enumerate(pages)
    ]


def _tag_responses():
    tags = [
        {"tagid": 1, "name": "Indie"},
        {"tagid": 2, "name": "first"},
        {"tagid": 2, "name": " Café 🎮", "x": 1},
        {"tagid": "3", "name": "quoted id"},
        {"tagid": 4.0, "name": "float id"},
        {"tagid": 5},
        {"name": "no id"},
        {"tagid": BIG_ID, "name": "Puzzle"},
        {"tagid": 7, "name": None},
        {"tagid": True},
        None,
        6,
        '{"tagid": 8}',
    ]
    body = json.dumps({"tags": tags}, indent=1)
    older_rows = [
        (1, at(0), 200, '{"tags": [{"tagid": 9}]}'),
        (2, at(5), 200, '{"tags": []}'),
    ]
    invalid_bodies = [
        *malformed_variants(body),
        *INVALID_JSON_OBJECTS,
        None,
        '{"tags": {"tagid": 1}}',
        '{"tags": "[]"}',
        '{"Tags": []}',
    ]
    return [
        *older_rows,
        (3, at(5), 503, body),
        *(
            (10 + i, at(10 + i), 200, invalid_body)
            for i, invalid_body in enumerate(invalid_bodies)
        ),
    ]


def _listing_responses(rng):
    valid_body = '{"appids": [1, 2]}'
    edge_case_ids = [
        None,
        "007",
        7,
        " 8",
        "9\n",
        -3,
        4.5,
        True,
        BIG_ID,
        10 * BIG_ID,
        "٣",
        "",
    ]
    bodies = [
        *malformed_variants(valid_body),
        *malformed_variants('{"appids": []}'),
        *INVALID_JSON_OBJECTS,
        None,
        '{"appids": null, "a": []}',
    ]
    bodies += [
        json.dumps({"appids": edge_case_ids}),
        '{"appids": [], "appids": [3]}',
        '{"appids": "[1]"}',
    ]
    rows = [(1, 1, page, at(page), 200, body) for page, body in enumerate(bodies)]
    for run_id in (900, 2, 3):
        for tag_id in (1, 2, 3, 5, 6, 7, BIG_ID):
            for page in rng.sample(range(-1, 7), 6):
                ids = rng.sample(range(1, 70), rng.choice([0, 5, 9, 12, 20, 30]))
                status = rng.choice([200] * 8 + [206, 429, None])
                body = json.dumps({"appids": ids}).replace("[]", "[\n]")
                rows.append(
                    (run_id, tag_id, page, at(rng.randrange(-2000, 300)), status, body)
                )
    outage_rows = [
        (4, 5, page, at(600 + 40 * page), 429, "") for page in (0, 1, 2, 3, 7)
    ]
    day_boundary_rows = [
        (5, 6, 0, at(-24 * 60), 200, '{"appids": [77]}'),
        (6, 6, -2, at(1), 200, valid_body),
    ]
    return rows + outage_rows + day_boundary_rows


def _page_responses():
    rows = [
        (appid, 1, at(appid), 200, html) for appid, html in enumerate(store_pages(), 1)
    ]
    retry_bodies = [None, "", STORE_PAGE, edited_page({"Moss": "Later"}), "<p>gate</p>"]
    rows += [
        (50, attempt, at(1440 * (attempt // 3)), 404, html)
        for attempt, html in enumerate(retry_bodies, 1)
    ]
    return [
        *rows,
        (51, 2, at(3000), None, None),
        (51, 7, at(1), 200, store_pages()[5]),
        (77, 1, at(0), 500, ""),
    ]


def _review_responses():
    valid_body = review_body([ENGLISH_TEXT], "next")
    rows = [
        *paginated_review_responses(
            1,
            [
                [ENGLISH_TEXT] * 99 + ["short"],
                [f"{ENGLISH_TEXT} {i}" for i in range(100)],
                [ENGLISH_TEXT],
            ],
        ),
        *paginated_review_responses(3, [[]]),
        *paginated_review_responses(
            4,
            [
                ["Das ist der Hit und die Wucht"],
                ['It is "new"\n\\ é 🎮', "the the it"],
                [],
                [None],
            ],
        ),
        *paginated_review_responses(5, [[ENGLISH_TEXT], [ENGLISH_TEXT, None]]),
        *paginated_review_responses(7, [[ENGLISH_TEXT]] * 4)[::2],
        *paginated_review_responses(10, [[ENGLISH_TEXT]] * 3)[1:],
        *paginated_review_responses(
            12, [[ENGLISH_TEXT if page % 3 == 0 else "no"] for page in range(320)]
        ),
        *paginated_review_responses(14, [[ENGLISH_TEXT], [12345678901234]]),
        *paginated_review_responses(15, [[ENGLISH_TEXT]] * 2),
        (16, 0, 1, "*", at(0), 302, review_body([ENGLISH_TEXT], "*")),
        (16, -1, 1, "early", at(0), 200, valid_body),
        (17, -1, 1, "*", at(0), 200, valid_body),
        *(
            (18, 0, attempt, "*", at(attempt), 200 if attempt == 6 else 500, valid_body)
            for attempt in range(1, 7)
        ),
        (19, 0, 0, "*", at(0), 200, valid_body),
        (20, 0, 1, "*", at(0), None, None),
        (20, 0, 4, "*", at(1), 200, review_body([], "x")),
        (20, 0, 3, "*", at(2), 200, valid_body),
        (20, 1, 1, "next", at(3), 200, review_body([ENGLISH_TEXT], "*")),
        (
            21,
            0,
            1,
            "*",
            at(0),
            200,
            json.dumps({"reviews": EDGE_CASE_JSON_ELEMENTS, "cursor": ""}),
        ),
        (
            22,
            0,
            1,
            "*",
            at(0),
            200,
            json.dumps({"reviews": EDGE_CASE_JSON_ELEMENTS[5:6], "cursor": "*"}),
        ),
        (
            23,
            0,
            1,
            "*",
            at(0),
            200,
            '{"reviews": [{"review": 1, "review": "it is the end"}], "cursor": "*"}',
        ),
    ]
    invalid_bodies = [
        *malformed_variants(valid_body),
        *INVALID_JSON_OBJECTS,
        None,
        '{"reviews": [], "cursor": 5}',
        '{"cursor": "c"}',
    ]
    return rows + [
        (30 + i, 0, 1, "*", at(i), 200, body) for i, body in enumerate(invalid_bodies)
    ]


def _bucket_files():
    document = {
        "appid": "2",
        "name": 'A "b"\n🎮',
        "gone": None,
        "deep": {"name": "inner", "n": [1.5, 2]},
    }
    documents = [
        json.dumps(document, indent=2).replace("\n", "\r\n"),
        "{}",
        '\n{"name": 5}\n',
    ]
    documents += [
        '{"name": "a", "name": "b"}',
        *malformed_variants(json.dumps(document)),
        *INVALID_JSON_OBJECTS,
    ]
    arrays = [
        '[1, "1", " 1", -2, 2.0, 1e2, null, true, [3], {"a": 4}, "", "x\\"y", "true"]',
        "[]",
        "\n[1, 1, 5]",
    ]
    arrays += [
        *malformed_variants("[61, 62]"),
        "",
        "{}",
        '[63], "more": 1',
        "['64']",
        f"[{10 * BIG_ID}0]",
    ]
    files = {
        f"databucket/{appid}.html": html for appid, html in enumerate(store_pages(), 1)
    }
    files |= {
        f"databucket/{appid}.json": text for appid, text in enumerate(documents, 1)
    }
    files |= {
        f"raw/appids/{i % 3}/query_{i}.json": text for i, text in enumerate(arrays)
    }
    files |= {
        f"processed/appids/b{i}/all_appids.json": text for i, text in enumerate(arrays)
    }
    for stem in ("_hidden", "a.html.b", "é ü%20[1]:x", "old/1", "030", ""):
        files |= {
            f"databucket/{stem}.html": STORE_PAGE,
            f"databucket/{stem}.json": "{}",
        }
    for batch in ("b0", "_b 1+%41é", "b=2"):
        files[f"processed/appids/{batch}/appids.txt"] = "1\r\n\r\n\t2 \n2\n\xa03"
    files |= {
        "databucket/31.json.tmp": "{}",
        "databucket/32.HTML": STORE_PAGE,
        "databucket/33.json/inside.txt": "{}",
        "raw/appids/_x y/.query.bak": "[1, 70]",
        "raw/appids/loose.json": "[71]",
        "raw/appids/1/deeper/query_0.json": "[72]",
        "processed/appids/b0/done_appids.txt": "2\n9\n",
        "processed/appids/b1/done_appids.txt": "",
        "processed/appids/only/resumable_app_review.txt": "x y\n",
        "processed/appids/b0/appids.txt.bak": "80",
        "processed/appids/b0/deeper/appids.txt": "81",
        "processed/appids/appids.txt": "82",
    }
    return [(path, START, text) for path, text in files.items()]


def _review_lines():
    reviews = [
        {
            "review_id": 1,
            "author": {"author_id": "5", "playtime_minutes": 7},
            "review": "first",
            "votes_up": 1,
        },
        {
            "review_id": "1",
            "author": None,
            "review": "é\n🎮",
            "voted_up": True,
            "created_at": 1710037800,
        },
        {
            "review_id": 2,
            "author": "gone",
            "review": 5,
            "voted_up": "true",
            "votes_up": 3.0,
            "created_at": "0",
        },
        {
            "review_id": 3,
            "author": [{"author_id": 1}],
            "votes_up": -1,
            "created_at": 253402300800,
            "voted_up": 1,
        },
        {
            "review_id": 4,
            "author": {"author_id": {"a": 1}, "playtime_minutes": "9"},
            "created_at": 253402300799,
        },
        {
            "author": '{"author_id": 6}',
            "review_id": BIG_ID,
            "voted_up": False,
            "created_at": BIG_ID,
        },
        {
            "review_id": 1.5,
            "a.b": 1,
            "a": {"b": 2, "c": {"d1": {"": "12", 'q": 7': None}}},
            "A": [{"x": 1}],
        },
    ]
    valid_line = json.dumps({"appid": "3", "reviews": reviews[:1]})
    lines = [
        valid_line,
        valid_line,
        json.dumps({"appid": 4, "reviews": reviews + EDGE_CASE_JSON_ELEMENTS}),
        *malformed_variants(valid_line),
    ]
    lines += [
        *INVALID_JSON_OBJECTS,
        "{}",
        '{"appid": 60, "reviews": []}\r',
        '{"appid": 61,\n"reviews": {"a": 1}}',
    ]
    lines += [
        '{"appid": "app7", "reviews": [{"review_id": 9}]}',
        '{"appid": 7.0, "reviews": []}',
    ]
    lines += [
        '{"appid": 62, "reviews": [{"review_id": 10, "review": 1, "review": "last"}]}'
    ]
    return list(enumerate(lines))


def _app_contents(rng):
    values_by_column = {
        "name": ["Moss", " é 🎮\n", "", None],
        "type": ["game"] * 5 + ["dlc", "soundtrack", "Game", None],
        "required_age": ["0", "m", None],
        "release_date": [
            "Mar 4, 2021",
            "04 MARCH, 2021",
            "may 2020",
            "Sept 2021",
            "q3 2024",
            "Q5 2021",
            "2099",
            "1899",
            "Feb 29, 2023",
            "Feb 29, 2024",
            "Mar 0, 2021",
            "Mar  4, 2021",
            "2021\n",
            "Mar 10, 2024",
            "Mar 11, 2024",
            "Mar 123, 2021",
            "Coming soon",
            "",
            None,
        ],
        "about_the_game": [
            "<p>One&nbsp;<b>two</b>&amp;lt; &lt;b&gt; &#233;&#x1F3AE; &bogus;</p>",
            "1 < 2 <3 <!-- a > b --> c",
            "a<SCRIPT type=x>if (a<b) '</p>'</script >b<style>p{}</style>",
            "a<scripted>b<script>never",
            " <br> ",
            "a<!-- never",
            "cut <b",
            "",
            None,
        ],
        "pc_requirements": [
            "<b>Memory:</b> 1.5 GB <b>storage:</b>600mb RECOMMENDED: Memory: lots Memory: 2 GB Storage: 1GB",
            "Memory:&nbsp;512&nbsp;MB Storage: 1,000 MB",
            "Recommended: Memory: 8 gb Recommended: Storage: 2 MB",
            "Memory: 4. GB Storage: 2 TB",
            "None",
            "",
            None,
        ],
    }
    prices = ["9.99"] * 3 + [
        "1,299.00",
        "5",
        "0",
        "Free",
        "free",
        "9,99€",
        "9.",
        " 5",
        "1e3",
        "5\n",
        "",
        None,
    ]
    counts = ["7", "7", "9", "007", "999999999", "1000000000", "1,017", "-1", "", None]
    tags = [
        "Indie",
        "indie",
        " Indie\xa0",
        "Puzzle",
        "Old",
        "2D",
        "Ａ",
        "🎮",
        "(all)",
        "",
        None,
    ]
    studios = [*(f"Studio {i}" for i in range(150)), "Ａ", "🎮", "", None]

    def sample_or_none(values, max_size):
        return (
            None
            if rng.random() < 0.1
            else rng.choices(values, k=rng.randrange(max_size + 1))
        )

    def make_visit(appid, minutes):
        review_summary = {
            name: rng.choice(counts)
            for name in ("review_count", "rating_value", "best_rating")
        }
        return {
            name: rng.choice(values) for name, values in values_by_column.items()
        } | {
            "appid": appid,
            "crawled_at": at(minutes),
            "dlc_list": sample_or_none(
                [*map(str, range(1, 130)), "007", "x", "", None, str(BIG_ID), "1" * 19],
                2,
            ),
            "price_overview": rng.choice(
                [{"original_price": rng.choice(prices)}] * 9 + [None]
            ),
            "user_review": rng.choice([review_summary] * 5 + [{}, None]),
            "developers": sample_or_none(studios, 2),
            "publishers": sample_or_none(studios[100:], 2),
            "genres": sample_or_none(
                ["Action", "ACTION", "RPG", "(none)", "(all)", "", None], 3
            ),
            "user_tags": sample_or_none(tags, 8),
        }

    rows = [make_visit(1, 7 * step) for step in range(60)]
    for appid in [*range(2, 120), BIG_ID]:
        rows += [
            make_visit(appid, minutes)
            for minutes in rng.sample(range(-90, 90), rng.randint(1, 3))
        ]
    dlc_cycle_rows = [
        make_visit(200 + i, 0) | {"dlc_list": [str(200 + (i + 1) % 11), str(200 + i)]}
        for i in range(11)
    ]
    return rows + dlc_cycle_rows


def _user_reviews(rng):
    texts = [ENGLISH_TEXT] * 3 + [
        "IT IS THE WORST,and the slowest",
        "the the it",
        "the the it!",
        "the 🎮🎮🎮🎮🎮🎮",
        "in in in in in",
        "the der the die",
        "théâtre of1the2end",
        "Le jeu est un des meilleurs",
        "这个游戏真的非常非常好玩啊",
        "12345 67890 !",
        "",
        None,
    ]
    rows = []
    for review_id in [*range(-5, 900), BIG_ID]:
        created_at = at(
            1440 * rng.choice([-400, -62, -29, -28, -1, 0, 0, 0, 25])
            + rng.randrange(-9, 9) * 10
        )
        for fetch_minute in rng.sample(range(200), rng.choice([1, 1, 2, 5])):
            rows.append(
                {
                    "review_id": review_id,
                    "appid": rng.choice(
                        [1, rng.randrange(1, 30), rng.randrange(110, 125)]
                    ),
                    "author_id": rng.choice([None, 1, *[rng.randrange(120)] * 6]),
                    "lang": rng.choice(["en", "en", "fr", "", None]),
                    "review": rng.choice(texts),
                    "voted_up": rng.choice([True, True, False, False, None]),
                    "votes_up": rng.choice([None, 0, 1, 2**31 - 1]),
                    "playtime_minutes": rng.choice(
                        [None, -1, 0, 119, 120, 599, 600, 3000, 2**31 - 1]
                    ),
                    "created_at": created_at + timedelta(days=fetch_minute % 7 // 6),
                    "fetched_at": at(fetch_minute),
                }
            )
    return rows


def build_tables():
    """Return the rows of every input table. Log tables are shuffled and contain duplicate rows."""
    rng = random.Random(5)

    def duplicate_and_shuffle(rows):
        rows = rows + rng.sample(rows, len(rows) // 5)
        return rng.sample(rows, len(rows))

    manifests = {
        "all": range(1, 60),
        "done": [*range(1, 60, 2), 4, 10, 12, 14, 16, 18, 20, 22, 500],
    }
    manifests |= {"reviewed": [9, 11, 60, 501], "ALL": [502]}
    web_pages = [
        '<HTML LANG=en><nav><a> A </a><a><b>B</nav><a>C</a><div class="x ad">&euro;<style>p{}</style></div>',
        "<html lang><body><article><h1>T<!-- c -->itle<p>open</body><nav></nav></html>",
        "<article>never closed",
        None,
    ]
    return {
        "store_tags": [
            (1, "Indie"),
            (2, "Old"),
            (3, "\tINDIE "),
            (5, None),
            (6, ""),
            (7, "2D"),
            (99, "Puzzle"),
        ],
        "tag_responses": _tag_responses(),
        "listing_responses": duplicate_and_shuffle(_listing_responses(rng)),
        "page_responses": duplicate_and_shuffle(_page_responses()),
        "review_responses": duplicate_and_shuffle(_review_responses()),
        "id_manifests": duplicate_and_shuffle(
            [(appid, name) for name, ids in manifests.items() for appid in ids]
        ),
        "bucket_files": _bucket_files(),
        "app_contents": duplicate_and_shuffle(_app_contents(rng)),
        "review_lines": _review_lines(),
        "user_reviews": duplicate_and_shuffle(_user_reviews(rng)),
        "pages": [(page_id, None, html) for page_id, html in enumerate(web_pages)],
    }
