"""What the insert-only tables leave out: later prices of a listing, ads posted
again under a new link, posts missed between two pages of a search, and how often
a search must be fetched to miss none."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlens.functions import fold_name, parse_post_datetime
from rentlens.operators import extract as X
from rentlens.operators.merge import KEY
from rentlens.plans.pages import classified, parse_result_pages
from rentlens.schema import CATEGORIES, MIN_PRICE
from rentlens.session import scratch_dir
from rentlens.sources.tables import read_listings, read_search_sets
from rentlens.sources.versions import VersionedTable, run_label


def _stored_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of both stored tables; ``category`` is the table's name."""
    rooms, apartments = (read_listings(spark, tables_dir, c).withColumn("category", F.lit(c)) for c in CATEGORIES)
    return rooms.unionByName(apartments)


def price_versions(sightings: DataFrame, *order: str) -> DataFrame:
    """Versions of each listing's price: one row per run of successive sightings at one price.

    ``sightings`` holds ``category``, ``post_link``, ``post_price`` and
    ``scrape_date``; ``order`` names the columns that put those of one listing in
    order. Sightings that repeat the price before them are dropped in the same
    sorted pass that finds the changes, and versions are numbered in that order
    too, so the sightings are shuffled once.
    """
    listing = Window.partitionBy(*KEY).orderBy(*order)
    before = F.lag("post_price").over(listing)
    changes = sightings.withColumn("price_change", F.col("post_price") - before).where(
        F.col("price_change").isNull() | (F.col("price_change") != 0)
    )
    return changes.select(
        *KEY,
        F.row_number().over(listing).cast("long").alias("version"),
        "post_price",
        F.col("scrape_date").alias("valid_from"),
        F.lead("scrape_date").over(listing).alias("valid_to"),
        "price_change",
    )


def listing_price_history(
    spark: SparkSession, tables_dir: str, history_dir: str | None = None, min_price: int = MIN_PRICE
) -> DataFrame:
    """Write every price that a listing was seen at, and since when, to a table of its own; return it.

    Sightings are the stored rows and the posts of all saved pages. The last
    version of a listing is open (null ``valid_to``). ``history_dir`` is a
    versioned table, to which each run adds a complete history; by default it is
    a new folder below the session's checkpoint folder. The stored tables are
    only read.
    """
    columns = [*KEY, "post_price", "scrape_date", "page_id", "pos", "id"]
    stored = _stored_listings(spark, tables_dir).select(*columns, F.lit(0).alias("_from_page"))
    seen = parse_result_pages(spark, tables_dir, min_price).select(*columns, F.lit(1).alias("_from_page"))
    versions = price_versions(stored.unionByName(seen), "scrape_date", "page_id", "pos", "_from_page", "id")
    history = VersionedTable(spark, history_dir or scratch_dir(spark, "price-history"))
    history.write(versions, run_label())
    return history.read_latest()


def prices_on(history: DataFrame, day: dt.date) -> DataFrame:
    """The price that each listing had at the end of ``day``, as far as it had been seen by then."""
    open_then = (F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day)))
    return history.where(open_then).select(*KEY, "post_price", "valid_from")


def reposted_ads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ads stored under several links: same category, neighborhood and title.

    Case and white space of neighborhood and title don't matter. Rows are first
    summed up per link, which bounds what a title that many ads share (such as
    "room for rent") sends over the network.
    """
    rows = _stored_listings(spark, tables_dir).select(
        "category", fold_name(F.col("neighborhood")).alias("neighborhood"), fold_name(F.col("post_title_text")).alias("title"),
        "post_link", "post_price", "post_datetime",
    )
    ad = ["category", "neighborhood", "title"]
    links = (
        rows.where((F.col("neighborhood") != "") & (F.col("title") != ""))
        .groupBy(*ad, "post_link")
        .agg(F.min("post_price").alias("low"), F.max("post_price").alias("high"), F.min("post_datetime").alias("first"), F.max("post_datetime").alias("last"))
    )
    return (
        links.groupBy(*ad)
        .agg(
            F.count(F.lit(1)).alias("links"),
            F.min("low").alias("lowest_price"),
            F.max("high").alias("highest_price"),
            F.min("first").alias("first_posted"),
            F.max("last").alias("last_posted"),
        )
        .where(F.col("links") > 1)
    )


def _with_previous_page(pages: DataFrame) -> DataFrame:
    """``pages`` with the page fetched before each in the same search, if any.

    Within a day a window finds it; the first page of a day follows the last
    one of the search's day before. So no task holds all pages of a search.
    """
    search = ["category", "region"]
    same_day = F.lag("page_id").over(Window.partitionBy(*search, "scrape_date").orderBy("page_id"))
    days = pages.groupBy(*search, "scrape_date").agg(F.max("page_id").alias("_last"))
    day_before = F.lag("_last").over(Window.partitionBy(*search).orderBy("scrape_date"))
    days = days.select(*search, "scrape_date", day_before.alias("_day_before"))
    found = pages.withColumn("_same_day", same_day).join(days, [*search, "scrape_date"])
    return found.withColumn("previous_page_id", F.coalesce("_same_day", "_day_before")).drop("_same_day", "_day_before")


def page_overlaps(posts: DataFrame) -> DataFrame:
    """How many links each page shares with the search's page before it, and the time missed when it shares none.

    ``posts`` are raw posts; repeated ones change nothing.
    """
    # Read by four branches below: pages are parsed once.
    posts = posts.select(
        "category", "region", "scrape_date", "page_id", "post_link", parse_post_datetime(F.col("datetime_text")).alias("posted")
    ).checkpoint()
    links = posts.where(F.col("post_link") != "").select("page_id", "post_link").distinct()
    pages = (
        posts.groupBy("category", "region", "scrape_date", "page_id")
        .agg(
            F.count_distinct(F.when(F.col("post_link") != "", F.col("post_link"))).alias("links"),
            F.min("posted").alias("_earliest"),
            F.max("posted").alias("_latest"),
        )
        .where(F.col("links") > 0)
    )
    pages = _with_previous_page(pages).checkpoint()
    followed = pages.where(F.col("previous_page_id").isNotNull())
    shared = (
        links.join(followed.select("page_id", "previous_page_id"), "page_id")
        .join(links.select(F.col("page_id").alias("previous_page_id"), "post_link"), ["previous_page_id", "post_link"])
        .groupBy("page_id")
        .agg(F.count(F.lit(1)).alias("shared_links"))
    )
    before = pages.select(F.col("page_id").alias("previous_page_id"), F.col("_latest").alias("_from"))
    gap = F.col("shared_links") == 0
    return (
        followed.join(shared, "page_id", "left")
        .na.fill(0, ["shared_links"])
        .join(before, "previous_page_id")
        .select(
            "category", "region", "scrape_date", "page_id", "previous_page_id", "links", "shared_links",
            gap.alias("gap"), F.when(gap, F.col("_from")).alias("gap_from"), F.when(gap, F.col("_earliest")).alias("gap_to"),
        )
    )


def collection_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where a search was fetched too late: pages that share no post with the page before."""
    return page_overlaps(X.raw_posts(classified(spark, tables_dir)))


def busiest_spans(arrivals: DataFrame, capacities: DataFrame) -> DataFrame:
    """The shortest time in which more listings arrived at a search than one of its pages lists.

    ``arrivals`` hold ``category``, ``region``, ``post_link`` and ``post_datetime``;
    a link counts once, at its earliest time. ``capacities`` give each search's
    ``page_listings``. Listings are first counted per post time, of which there is
    one a minute at most, so no task holds all listings of a search. Of the
    listings posted at one time the first is followed soonest by a full page.
    """
    search = ["category", "region"]
    links = arrivals.groupBy(*search, "post_link").agg(F.min("post_datetime").alias("at"))
    times = links.groupBy(*search, "at").agg(F.count(F.lit(1)).alias("n")).where(F.col("at").isNotNull())
    times = times.withColumn("place", F.sum("n").over(Window.partitionBy(*search).orderBy("at"))).join(capacities, search)
    never = F.lit(None).cast("timestamp_ntz")
    reached = times.select(*search, "place", F.col("at").alias("until"), never.alias("since"))
    asked = times.select(*search, (F.col("place") - F.col("n") + 1 + F.col("page_listings")).alias("place"), never.alias("until"), F.col("at").alias("since"))
    # From the last place back, the time last passed is the first by which a place was reached.
    back = Window.partitionBy(*search).orderBy(F.desc("place"), F.desc_nulls_last("until")).rowsBetween(Window.unboundedPreceding, 0)
    pairs = reached.unionByName(asked).withColumn("until", F.last("until", ignorenulls=True).over(back)).where("since is not null and until is not null")
    of_day = lambda time: F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time)
    seconds = F.datediff("until", "since").cast("long") * 86400 + of_day("until") - of_day("since")
    shortest = pairs.groupBy(*search).agg(F.min(F.struct(seconds.alias("seconds"), "since")).alias("_pair"))
    return shortest.select(*search, F.floor(F.col("_pair.seconds") / 60).cast("long").alias("minutes"), F.col("_pair.since").alias("busiest_from"))


def longest_fetch_interval(spark: SparkSession, tables_dir: str, min_price: int = MIN_PRICE) -> DataFrame:
    """How many minutes may pass between two fetches of each search before its one page can miss listings.

    Searches without listings on their pages, or with no more stored listings
    than a page holds, have none.
    """
    search = ["category", "region"]
    per_page = parse_result_pages(spark, tables_dir, min_price).groupBy(*search, "page_id").agg(F.count(F.lit(1)).alias("n"))
    capacities = per_page.groupBy(*search).agg(F.max("n").alias("page_listings")).checkpoint()
    spans = busiest_spans(_stored_listings(spark, tables_dir), capacities)
    searches = read_search_sets(spark, tables_dir).select("search_id", *search)
    return searches.join(capacities, search, "left").join(spans, search, "left").select("search_id", *search, "page_listings", "minutes", "busiest_from")
