"""Registry of streams by name, and the static side tables they need."""

from shelfmill.crawl.catalog import current_catalog
from shelfmill.crawl.ledgers import DONE, LISTED, get_manifest_ids, pending_apps
from shelfmill.lake import Lake
from shelfmill.sources.tables import read_table
from shelfmill.streaming.base import LandingZone, Stream
from shelfmill.streaming.ingest import CatalogIngest, ReviewCollection
from shelfmill.streaming.monitors import CrawlHealth, ListingToPageLag, NewAppIds
from shelfmill.streaming.reviews import DailyReviews, VerdictFlips

# Maps each stream class to an input table and the transform that derives the stream's side table from it.
_SIDE_TABLES = {
    CatalogIngest: (
        "id_manifests",
        lambda manifests: get_manifest_ids(manifests, DONE),
    ),
    ReviewCollection: (
        "id_manifests",
        lambda manifests: pending_apps(manifests, "reviews"),
    ),
    NewAppIds: ("id_manifests", lambda manifests: get_manifest_ids(manifests, LISTED)),
    DailyReviews: ("app_contents", current_catalog),
}

STREAMS = {
    stream_cls.name: stream_cls
    for stream_cls in (*_SIDE_TABLES, CrawlHealth, ListingToPageLag, VerdictFlips)
}


def build_stream(
    stream_cls: type[Stream], lake: Lake, landing: LandingZone, data_dir: str
) -> Stream:
    """Build a stream with default options, loading its side table, if any, from ``data_dir``."""
    if stream_cls not in _SIDE_TABLES:
        return stream_cls(lake, landing)
    table, transform = _SIDE_TABLES[stream_cls]
    return stream_cls(lake, landing, transform(read_table(lake.spark, data_dir, table)))
