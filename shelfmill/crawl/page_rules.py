"""Selectors and extraction rules for the catalog fields on a store page.

Each rule takes ``find``, which turns a selector into a column, and returns the field's expression.
Null means the field's container is missing from the page; an empty string or array means it is empty.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfmill.functions.lists import deduplicate_by_key
from shelfmill.functions.numbers import FREE
from shelfmill.functions.text import strip
from shelfmill.operators.extraction import Finder, Rule, stripped_rule
from shelfmill.operators.selectors import PAGE, Selector

CURRENCY = "USD"

# The store's page layout: the class names, ids and labels that identify each block.
TITLE = PAGE.first("div", has_class="apphub_AppName")
PURCHASE_AREA = PAGE.first("div", has_class="game_area_purchase")
DLC_BUBBLE = PURCHASE_AREA.first("div", has_class="game_area_dlc_bubble")
SOUNDTRACK_BUBBLE = PURCHASE_AREA.first("div", has_class="game_area_soundtrack_bubble")
AGE_IMAGES = PAGE.first("div", has_class="game_rating_icon").every("img")
DLC_ROWS = PAGE.first("div", has_class="game_area_dlc_section").every(
    "a", has_class="game_area_dlc_row"
)
DLC_ROW_PREFIX = "dlc_row_"
OFFER_WRAPPER = PAGE.first("div", has_class="game_area_purchase_game_wrapper")
OFFER_CLASS = "game_area_purchase_game"
DISCOUNTED_PRICE_CLASS = "discount_original_price"
PLAIN_PRICE_CLASS = "game_purchase_price"
DESCRIPTIONS = PAGE.every("div", has_class="game_area_description")
REQUIREMENTS = PAGE.first("div", classes="game_page_autocollapse sys_reqs")
RATING_ROW = PAGE.first(
    "a", has_class="user_reviews_summary_row", where=("itemprop", "aggregateRating")
)
RATING_STATUS = PAGE.first(
    "span", has_class="game_review_summary", where=("itemprop", "description")
)
RELEASE_DATE = PAGE.first("div", has_class="release_date").first(
    "div", has_class="date"
)
DEVELOPERS = PAGE.first(
    "div", classes="summary column", where=("id", "developers_list")
)
PUBLISHER_LABEL = PAGE.first("div", classes="subtitle column", text="Publisher:")
PUBLISHERS = PUBLISHER_LABEL.next_sibling("div", classes="summary column")
GENRES = PAGE.first("b", text="Genre:").next_sibling("span")
USER_TAGS = PAGE.first("div", classes="glance_tags popular_tags")


def _extract_link_texts(container: Selector) -> Rule:
    return stripped_rule(container.every("a").text())


name = stripped_rule(TITLE.text())
release_date = stripped_rule(RELEASE_DATE.text())
pc_requirements = stripped_rule(REQUIREMENTS.html())
developers = _extract_link_texts(DEVELOPERS)
publishers = _extract_link_texts(PUBLISHERS)
shown_genres = _extract_link_texts(GENRES)
user_tags = _extract_link_texts(USER_TAGS)


def app_type(find: Finder) -> Column:
    """Classify the app as ``soundtrack``, ``dlc`` or ``game`` from the bubble element in the purchase area."""
    return (
        F.when(find(SOUNDTRACK_BUBBLE.tag()).isNotNull(), "soundtrack")
        .when(find(DLC_BUBBLE.tag()).isNotNull(), "dlc")
        .otherwise("game")
    )


def required_age(find: Finder) -> Column:
    """Extract the age rating from the rating icon's file name, defaulting to ``0`` if there is no icon."""
    file_name = F.substring_index(F.get(find(AGE_IMAGES.attr("src")), 0), "/", -1)
    return F.coalesce(F.substring_index(file_name, ".png", 1), F.lit("0"))


def dlc_list(find: Finder) -> Column:
    """Extract the DLC ids listed on a game's page; null for other app types."""
    dlc_ids = F.transform(
        find(DLC_ROWS.attr("id")),
        lambda row_id: F.replace(row_id, F.lit(DLC_ROW_PREFIX)),
    )
    return F.when(app_type(find) == "game", F.coalesce(dlc_ids, F.array()))


def reject_reason(find: Finder) -> Column:
    """Return the reason the page fails validation, or null if it is valid."""
    age_images = find(AGE_IMAGES.attr("src"))
    dlc_ids = find(DLC_ROWS.attr("id"))
    has_unexpected_dlc = (F.size(dlc_ids) > 0) & (app_type(find) != "game")
    return (
        F.when(find(TITLE.text()).isNull(), "no_name")
        .when(find(PURCHASE_AREA.tag()).isNull(), "no_purchase_area")
        .when(age_images.isNotNull() & F.get(age_images, 0).isNull(), "bad_age_icon")
        .when(F.exists(dlc_ids, F.isnull) | has_unexpected_dlc, "bad_dlc")
    )


def _extract_list_price(
    find: Finder, discounted_offers: Selector, plain_offers: Selector
) -> Column:
    price_text = F.coalesce(
        find(discounted_offers.first("div", has_class=DISCOUNTED_PRICE_CLASS).text()),
        find(plain_offers.first("div", has_class=PLAIN_PRICE_CLASS).text()),
    )
    amount = F.replace(strip(price_text), F.lit("$"))
    return F.when(amount.contains(FREE), FREE).otherwise(amount)


def lenient_price(find: Finder) -> Column:
    """Extract the list price from any regular offer. Demos and bundles have extra CSS classes and are ignored."""
    regular_offers = PAGE.every("div", classes=OFFER_CLASS)
    return _extract_list_price(find, regular_offers, regular_offers)


def strict_price(find: Finder) -> Column:
    """Extract the list price from the first offer, regardless of its type."""
    wrapped_offer = OFFER_WRAPPER.first("div", has_class=OFFER_CLASS)
    return _extract_list_price(
        find, wrapped_offer, PAGE.first("div", has_class=OFFER_CLASS)
    )


def price_overview(price_rule: Rule) -> Rule:
    """Build a rule that returns a struct of the store's currency and the extracted price."""
    return lambda find: F.struct(
        F.lit(CURRENCY).alias("currency"), price_rule(find).alias("original_price")
    )


def about_the_game(find: Finder) -> Column:
    """Concatenate the HTML of all description blocks."""
    return F.array_join(find(DESCRIPTIONS.html()), "")


def user_review(find: Finder) -> Column:
    """Extract the review summary as a map of the page's rating properties, plus ``status``.

    Duplicate keys keep their last value. If any key or value is missing, the whole summary is null.
    """
    meta_tags = RATING_ROW.every("meta")
    keys = F.array_append(find(meta_tags.attr("itemprop")), "status")
    values = F.array_append(
        find(meta_tags.attr("content")), strip(find(RATING_STATUS.text()))
    )
    entries = F.zip_with(
        keys,
        values,
        lambda key, value: F.struct(key.alias("key"), value.alias("value")),
    )
    return F.when(
        F.forall(F.concat(keys, values), F.isnotnull),
        F.map_from_entries(deduplicate_by_key(entries)),
    )


def genres(find: Finder) -> Column:
    """Extract the genres; null for a soundtrack, because its page shows the parent game's genres."""
    return F.when(app_type(find) != "soundtrack", shown_genres(find))


def strict_reject_reason(find: Finder) -> Column:
    """Like ``reject_reason``, but also require the release date, developer, publisher, genre and tag blocks."""
    required_rules = {
        "no_release_date": release_date,
        "no_developers": developers,
        "no_publishers": publishers,
        "no_genres": shown_genres,
        "no_tags": user_tags,
    }
    null_checks = (
        F.when(rule(find).isNull(), reason) for reason, rule in required_rules.items()
    )
    return F.coalesce(reject_reason(find), *null_checks)


LENIENT_RULES: dict[str, Rule] = {
    "reject_reason": reject_reason,
    "name": name,
    "type": app_type,
    "required_age": required_age,
    "dlc_list": dlc_list,
    "price_overview": price_overview(lenient_price),
    "about_the_game": about_the_game,
    "pc_requirements": pc_requirements,
    "user_review": user_review,
    "release_date": release_date,
    "developers": developers,
    "publishers": publishers,
    "genres": genres,
    "user_tags": user_tags,
}

STRICT_RULES: dict[str, Rule] = LENIENT_RULES | {
    "reject_reason": strict_reject_reason,
    "price_overview": price_overview(strict_price),
    "genres": shown_genres,
}
