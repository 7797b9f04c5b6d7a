"""Review pagination: paging through one app's reviews, newest first, until the quota is met or none remain.

Each response is evaluated independently, before any shuffle. Cross-page state comes from running sums and
the stopping page from an aggregate, so the work stays distributed however many pages an app has.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmill.crawl.review_lines import review_text
from shelfmill.functions import json_text
from shelfmill.functions.language import SHORT_TEXT_LENGTH, is_long, is_usable
from shelfmill.models.language_detector import LanguageDetector
from shelfmill.operators.frames import evaluate_once, matching
from shelfmill.operators.ranking import first_per_group
from shelfmill.operators.sequences import with_running_sums
from shelfmill.scratch import materialize

PAGE_KEY = ["appid", "page_no"]
FIRST_CURSOR = "*"
FINISHED_OUTCOMES = ("empty", "quota", "same_cursor")

# Most paginations end within this many pages, so these are parsed first. The value does not affect results.
OPENING_PAGES = 16


@dataclass(frozen=True)
class ReviewPolicy:
    """Review filter criteria, the per-app review quota, and the maximum number of attempts per request.

    Language is detected with a common-word heuristic, or with the model saved at ``language_detector`` if set.
    """

    language: str = "en"
    longer_than: int = SHORT_TEXT_LENGTH
    quota: int = 100
    max_attempts: int = 5
    language_detector: str | None = None


DEFAULT_POLICY = ReviewPolicy()


def is_successful() -> Column:
    """Return whether a request received a response with a status below 400. Never null."""
    return F.coalesce(F.col("status") < 400, F.lit(False))


def resolve_attempts(
    responses: DataFrame, max_attempts: int = DEFAULT_POLICY.max_attempts
) -> DataFrame:
    """Deduplicate to one response per page: the first success within ``max_attempts``, else the last failure."""
    attempt = F.col("attempt")
    sort_key = F.when(is_successful(), attempt).otherwise(
        2 * max_attempts + 1 - attempt
    )
    response = F.struct("attempt", "status", (~is_successful()).alias("failed"), "body")
    n_tries = F.size(
        F.filter("logged", lambda attempt_no: attempt_no <= F.col("chosen.attempt"))
    )
    return (
        responses.where(attempt.between(1, max_attempts))
        .groupBy(PAGE_KEY)
        .agg(
            F.min_by(response, sort_key).alias("chosen"),
            F.collect_set(attempt).alias("logged"),
        )
        .select(*PAGE_KEY, "chosen.*", n_tries.alias("n_tries"))
        .select(*PAGE_KEY, "attempt", "status", "failed", "n_tries", "body")
    )


def _parse_bodies(responses: DataFrame, should_parse: Column) -> DataFrame:
    """Add ``next_cursor`` and ``reviews``; ``reviews`` is null unless ``should_parse`` holds and the body has both."""
    body = F.col("body")
    cursor = F.when(
        should_parse & json_text.is_object(body),
        json_text.get_string_field(body, "cursor"),
    )
    reviews = F.when(
        F.col("next_cursor").isNotNull(), json_text.elements(body, "reviews")
    )
    return evaluate_once(evaluate_once(responses, next_cursor=cursor), reviews=reviews)


def explode_reviews(responses: DataFrame) -> DataFrame:
    """Explode successful responses into one row per review. An empty or malformed page yields one at ``pos`` -1."""
    request_key = [*PAGE_KEY, "attempt"]
    pages = _parse_bodies(
        responses.where(is_successful()).dropDuplicates(request_key), F.lit(True)
    )
    is_malformed = F.col("reviews").isNull()
    page_state = (
        F.when(is_malformed, "broken")
        .when(F.size("reviews") == 0, "empty")
        .otherwise("ok")
    )
    return (
        pages.withColumns(
            {
                "page_state": page_state,
                "next_cursor": F.when(~is_malformed, F.col("next_cursor")),
            }
        )
        .select(
            *request_key,
            "page_state",
            "next_cursor",
            F.posexplode_outer("reviews").alias("pos", "element"),
        )
        .select(
            *request_key,
            F.coalesce("pos", F.lit(-1)).alias("pos"),
            "page_state",
            "next_cursor",
            review_text(F.col("element")).alias("review"),
            F.col("element").alias("review_json"),
        )
    )


def _with_kept_reviews(pages: DataFrame, policy: ReviewPolicy) -> DataFrame:
    """Add ``kept``, each page's ``reviews`` whose ``texts`` pass the policy's length and language filters."""
    if not policy.language_detector:
        usable = F.filter(
            "reviews",
            lambda _, pos: is_usable(
                F.col("texts")[pos], policy.language, policy.longer_than
            ),
        )
        return evaluate_once(pages, kept=usable)
    pages = materialize(
        pages.drop("body").withColumn("serial", F.monotonically_increasing_id())
    )
    texts = pages.select("serial", F.posexplode("texts").alias("pos", "review"))
    detector = LanguageDetector.load(pages.sparkSession, policy.language_detector)
    predictions = detector.detect(
        texts.where(is_long(F.col("review"), policy.longer_than)), ["serial", "pos"]
    )
    matches_by_page = predictions.where(
        F.col("predicted_lang") == policy.language
    ).groupBy("serial")
    pages = pages.join(
        matches_by_page.agg(F.collect_set("pos").alias("wanted")), "serial", "left"
    )
    return pages.withColumn(
        "kept", F.filter("reviews", lambda _, pos: F.array_contains("wanted", pos))
    )


def summarize_responses(
    responses: DataFrame, policy: ReviewPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Reduce each response to the fields needed for pagination: its cursor, counts and ``kept`` reviews.

    ``answer`` is the attempt number if it succeeded within ``max_attempts``. ``fault`` is the reason the
    response is unusable, if any.
    """
    valid_attempt = F.when(
        is_successful() & F.col("attempt").between(1, policy.max_attempts),
        F.col("attempt"),
    )
    pages = _parse_bodies(
        responses.withColumn("answer", valid_attempt), F.col("answer").isNotNull()
    )
    pages = evaluate_once(pages, texts=F.transform("reviews", review_text))
    texts = F.col("texts")
    failure_reason = (
        F.when(F.col("answer").isNull(), "failed_request")
        .when(texts.isNull(), "bad_body")
        .when(F.exists(texts, F.isnull), "no_text")
    )
    return _with_kept_reviews(pages, policy).select(
        *PAGE_KEY,
        "answer",
        failure_reason.alias("fault"),
        "next_cursor",
        (F.col("next_cursor") == F.col("sent_cursor")).alias("repeats_cursor"),
        F.array_size(texts).alias("n_seen"),
        F.array_size("kept").alias("n_kept"),
        "kept",
    )


def select_best_attempts(summaries: DataFrame) -> DataFrame:
    """Deduplicate to one summary per page, preferring the earliest successful attempt."""
    return first_per_group(summaries, PAGE_KEY, F.asc_nulls_last("answer"))


def _build_stop_candidate(quota: int) -> Column:
    """Build a struct of the stopping page, outcome and totals, assuming no earlier page stops the pagination.

    A page whose position differs from its number follows a gap. A page with no stop condition falls back to
    reporting the next page as missing. That is only true of the last page, so ``rank`` sorts these fallbacks last.
    """
    position = F.col("pages_so_far") - 1
    failure_reason = F.col("fault")
    total_seen = F.col("seen_so_far")
    total_kept = F.col("kept_so_far")
    seen_before = total_seen - F.zeroifnull("n_seen")
    kept_before = total_kept - F.zeroifnull("n_kept")
    abort_reason = F.when(F.col("page_no") != position, "missing_page").otherwise(
        failure_reason
    )
    stop_reason = (
        F.when(F.col("n_seen") == 0, "empty")
        .when(total_kept >= quota, "quota")
        .when(F.col("repeats_cursor"), "same_cursor")
    )

    def make_candidate(
        rank: Column, outcome: Column, last_page: Column, n_seen: Column, n_kept: Column
    ) -> Column:
        return F.struct(
            rank.alias("rank"),
            outcome.alias("outcome"),
            last_page.cast("int").alias("last_page"),
            n_seen.alias("n_seen"),
            n_kept.alias("n_kept"),
        )

    fallback = make_candidate(
        F.lit(2**62) - position,
        F.lit("missing_page"),
        position + 1,
        total_seen,
        total_kept,
    )
    return (
        F.when(F.col("page_no") < 0, fallback)
        .when(
            abort_reason.isNotNull(),
            make_candidate(position, abort_reason, position, seen_before, kept_before),
        )
        .when(
            stop_reason.isNotNull(),
            make_candidate(position, stop_reason, position, total_seen, total_kept),
        )
        .otherwise(fallback)
    )


def resolve_pagination(
    pages: DataFrame, quota: int = DEFAULT_POLICY.quota
) -> DataFrame:
    """Compute each app's ``outcome``, ``finished``, ``last_page``, ``n_seen`` and ``n_kept``.

    Expects one summary per page. ``reviews`` holds the kept reviews of a finished pagination in page order.
    The page that reaches the quota is not truncated, so the array is bounded by the quota plus one page.
    """
    has_valid_page_no = F.col("page_no") >= 0
    running_totals = with_running_sums(
        pages,
        ["appid"],
        ["page_no"],
        pages_so_far=has_valid_page_no.cast("int"),
        seen_so_far=F.when(has_valid_page_no, F.col("n_seen")),
        kept_so_far=F.when(has_valid_page_no, F.col("n_kept")),
    )
    adds_to_quota = (
        has_valid_page_no
        & (F.col("n_kept") > 0)
        & (F.col("kept_so_far") - F.col("n_kept") < quota)
    )
    paginations = running_totals.groupBy("appid").agg(
        F.min(_build_stop_candidate(quota)).alias("end"),
        F.sort_array(
            F.collect_list(F.when(adds_to_quota, F.struct("page_no", "kept")))
        ).alias("harvest"),
    )
    is_finished = F.col("end.outcome").isin(*FINISHED_OUTCOMES)
    included_pages = F.filter(
        "harvest", lambda page: page["page_no"] <= F.col("end.last_page")
    )
    return paginations.select(
        "appid",
        "end.outcome",
        is_finished.alias("finished"),
        "end.last_page",
        "end.n_seen",
        "end.n_kept",
        F.when(is_finished, F.flatten(included_pages["kept"])).alias("reviews"),
    )


def _find_continuing_apps(initial_pages: DataFrame, quota: int) -> DataFrame:
    """Return the apps whose first ``OPENING_PAGES`` pages contain no gap, failure or stop condition."""
    has_next_page = (
        F.col("fault").isNull()
        & (F.col("n_seen") > 0)
        & ~F.col("repeats_cursor").eqNullSafe(True)
    )
    continues = (F.count_if(has_next_page) == OPENING_PAGES) & (F.sum("n_kept") < quota)
    return (
        initial_pages.where(F.col("page_no") >= 0)
        .groupBy("appid")
        .agg(continues.alias("goes_on"))
        .where("goes_on")
    )


def build_page_summaries(
    responses: DataFrame,
    policy: ReviewPolicy = DEFAULT_POLICY,
    with_reviews: bool = True,
) -> DataFrame:
    """Materialize the input of ``resolve_pagination``. If ``with_reviews`` is false, kept reviews are only counted.

    If an app's pagination ends within the first ``OPENING_PAGES`` pages, its later pages are neither parsed nor
    materialized. If that holds for every app, the response bodies are scanned only once.
    """

    def materialize_summaries(df: DataFrame) -> DataFrame:
        summaries = summarize_responses(df, policy)
        if not with_reviews:
            summaries = summaries.withColumn("kept", F.lit(None).cast("array<string>"))
        return materialize(select_best_attempts(summaries))

    is_later = F.col("page_no") >= OPENING_PAGES
    initial = materialize_summaries(
        responses.where(~is_later | F.col("page_no").isNull())
    )
    later = responses.where(is_later)
    # For an app with no initial pages, one later page is enough to detect that its first page is missing.
    orphans = (
        later.groupBy("appid")
        .agg(F.min("page_no").alias("page_no"))
        .join(initial, "appid", "left_anti")
    )
    continuing_apps = _find_continuing_apps(initial, policy.quota)
    if continuing_apps.select("appid").union(orphans.select("appid")).isEmpty():
        return initial
    remaining = materialize_summaries(matching(later, continuing_apps, ["appid"]))
    return initial.unionByName(remaining).unionByName(
        materialize(orphans), allowMissingColumns=True
    )


def walk_status(
    responses: DataFrame, policy: ReviewPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return where and why each app's review pagination finished or was interrupted."""
    return resolve_pagination(
        build_page_summaries(responses, policy, with_reviews=False), policy.quota
    ).drop("reviews")
