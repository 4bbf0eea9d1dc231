"""Listing tables that later jobs read: the clean snapshot table and the current state.

- The clean table has one row per (listing, snapshot), the latest scrape
  winning, with dates parsed; it is written partitioned by snapshot so that
  snapshot queries prune to one folder.
- The current table has one row per listing ever seen, with its values from
  the latest snapshot containing it. It is maintained by merging snapshots in
  date order; each merge writes a new version and then notes what it merged,
  so a stopped run resumes with the next snapshot. Merging a snapshot again
  changes nothing, and later scrapes of a merged snapshot are merged too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.exprs import strict_iso_date
from quarry.plans.listings import per_listing_snapshot, raw_listings
from quarry.session import new_run_dir
from quarry.sources.commits import read_newest, replace_table

CLEAN_COLUMNS = ["id", "name", "host_id", "host_name", "neighbourhood_group", "neighbourhood",
                 "latitude", "longitude", "room_type", "price", "minimum_nights",
                 "number_of_reviews", "last_review", "reviews_per_month",
                 "calculated_host_listings_count", "availability_365", "snapshot_date", "scraped_at"]

CURRENT_VALUES = ["name", "host_id", "neighbourhood_group", "neighbourhood", "room_type", "price",
                  "number_of_reviews", "availability_365"]


def clean_snapshots(raw: DataFrame) -> DataFrame:
    """One row per (id, snapshot_date), latest scrape; snapshot_date and last_review as dates."""
    latest = per_listing_snapshot(raw)
    return latest.select(*[strict_iso_date(c).alias(c) if c in ("snapshot_date", "last_review")
                           else F.col(c) for c in CLEAN_COLUMNS])


def snapshot_load(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean table, one folder per snapshot, and read it back."""
    out_dir = out_dir or new_run_dir(spark, "listings_clean")
    clean = clean_snapshots(raw_listings(spark, folder))
    # Sorting each task's rows by snapshot lets the writer keep one file open at a
    # time; a repartition by snapshot would put a whole snapshot in one task.
    return replace_table(clean.sortWithinPartitions("snapshot_date"), out_dir, ["snapshot_date"])


# --- current state --------------------------------------------------------------------

def snapshot_rows(view: DataFrame) -> DataFrame:
    """Per-(id, snapshot) rows shaped as current-table entries seen only in that snapshot."""
    day = F.to_date(F.col("snapshot_date"))
    return view.select("id", *CURRENT_VALUES, "scraped_at", day.alias("first_seen"), day.alias("last_seen"))


def merge_into_current(current: DataFrame | None, entries: DataFrame) -> DataFrame:
    """Merge entries into the current table: the newest snapshot's last scrape wins per id.

    first_seen and last_seen widen to cover both sides. The merge is
    idempotent and order-insensitive, so one batch of many snapshots gives the
    same table as merging them one at a time.
    """
    both = entries if current is None else current.unionByName(entries)
    # One aggregate per id: the newest row's values and the widest span.
    merged = both.groupBy("id").agg(
        F.max_by(F.struct(*CURRENT_VALUES, "scraped_at"), F.struct("last_seen", "scraped_at")).alias("_row"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
    return merged.select("id", "_row.*", "first_seen", "last_seen")


def with_active(current: DataFrame) -> DataFrame:
    """active = the listing appears in the newest snapshot of the table."""
    newest = current.agg(F.max("last_seen").alias("_newest")).withColumn("_g", F.lit(0))
    # ``newest`` is one row.
    joined = current.withColumn("_g", F.lit(0)).join(F.broadcast(newest), "_g")
    return joined.select("id", *CURRENT_VALUES, "first_seen", "last_seen",
                         (F.col("last_seen") == F.col("_newest")).alias("active"))


def current_state(spark: SparkSession, folder: str) -> DataFrame:
    """The current table from all snapshots in one merge."""
    view = per_listing_snapshot(raw_listings(spark, folder), [*CURRENT_VALUES, "scraped_at"])
    return with_active(merge_into_current(None, snapshot_rows(view)))


def snapshot_states(raw: DataFrame) -> DataFrame:
    """Per snapshot, a digest of its scrapes that changes when one is added; repeats don't count."""
    scrapes = raw.select("snapshot_date", "id", "scraped_at").distinct()
    return scrapes.groupBy("snapshot_date").agg(
        F.sum(F.xxhash64("id", "scraped_at").cast("decimal(20,0)")).cast("string").alias("state"))


def upsert_snapshots(spark: SparkSession, raw: DataFrame, table_dir: str,
                     snapshots: list[str] | None = None, one_at_a_time: bool = True) -> DataFrame:
    """Merge snapshots in date order into the current table at ``table_dir``.

    A snapshot is merged if its scrapes differ from those merged before, so
    replaying one is a no-op, late scrapes are taken in, and a rerun after a
    stop resumes with the next snapshot. With ``one_at_a_time=False`` all
    pending snapshots are merged in one step, which gives the same table.
    """
    table, ledger = f"{table_dir}/listings", f"{table_dir}/merged"
    merged = read_newest(spark, ledger)
    # One small row per snapshot date: the merge order of the loop below.
    done = {r["snapshot_date"]: r["state"] for r in merged.collect()} if merged is not None else {}
    found = {r["snapshot_date"]: r["state"] for r in snapshot_states(raw).collect()}
    pending = sorted(d for d in found if done.get(d) != found[d] and (snapshots is None or d in snapshots))
    view = per_listing_snapshot(raw, [*CURRENT_VALUES, "scraped_at"])
    current = read_newest(spark, table)
    for step in [[d] for d in pending] if one_at_a_time else [pending] if pending else []:
        entries = snapshot_rows(view.filter(F.col("snapshot_date").isin(*step)))
        current = replace_table(merge_into_current(current, entries), table)
        done |= {d: found[d] for d in step}
        replace_table(spark.createDataFrame(sorted(done.items()), "snapshot_date string, state string"), ledger)
    if current is None:
        raise ValueError("no snapshot to merge")
    return with_active(current)


def current_upsert(spark: SparkSession, folder: str, table_dir: str | None = None) -> DataFrame:
    """Upsert every snapshot into the current table and return it.

    A fresh table folder is used unless ``table_dir`` names one to resume.
    Pending snapshots are merged in one step (the same table as one at a
    time); each listing has its latest values, first and last snapshot seen,
    and whether it is in the newest snapshot.
    """
    table_dir = table_dir or new_run_dir(spark, "listings_current")
    return upsert_snapshots(spark, raw_listings(spark, folder), table_dir, one_at_a_time=False)


# --- history of offers ------------------------------------------------------------------

OFFER = ["host_id", "room_type", "price", "minimum_nights"]


def join_periods(periods: DataFrame) -> DataFrame:
    """Join neighbouring periods of a listing that have the same offer, and end each where the next begins.

    A single scrape is a period of one snapshot, so this both builds a history
    and extends one.
    """
    own = Window.partitionBy("id").orderBy("valid_from")
    offer = F.struct(*OFFER)
    starts = F.when(offer.eqNullSafe(F.lag(offer).over(own)), 0).otherwise(1)
    runs = periods.withColumn("_starts", starts).withColumn("_run", F.sum("_starts").over(own))
    joined = runs.groupBy("id", "_run").agg(F.min("valid_from").alias("valid_from"), F.any_value(offer).alias("_offer"),
                                            F.sum("snapshots").alias("snapshots"))
    return joined.select("id", "valid_from", F.lead("valid_from").over(own).alias("valid_to"), "_offer.*", "snapshots")


def extend_history(history: DataFrame | None, scrapes: DataFrame) -> DataFrame:
    """Add scrapes of later snapshots. Periods that have ended stay as they are."""
    new = scrapes.select("id", F.col("snapshot_date").alias("valid_from"), *OFFER, F.lit(1).cast("bigint").alias("snapshots"))
    if history is None:
        return join_periods(new)
    current = history.filter("valid_to is null").drop("valid_to")
    return history.filter("valid_to is not null").unionByName(join_periods(current.unionByName(new)))


def offer_history(spark: SparkSession, folder: str, table_dir: str | None = None) -> DataFrame:
    """Bring the table of offers up to the newest snapshot and return it.

    Later snapshots extend the table. If scrapes were added to a snapshot that
    it holds already, it is built anew. The table says in each row which
    scrapes it covers, so a stop can't part the two.
    """
    table_dir = table_dir or new_run_dir(spark, "listings_offers")
    raw = raw_listings(spark, folder)
    # One small row per snapshot date.
    states = sorted((r["snapshot_date"], r["state"]) for r in snapshot_states(raw).collect())
    history = read_newest(spark, table_dir)
    covered = history.select("covers").first() if history is not None else None
    done = [s for s in states if covered and s[0] <= covered["covers"][-1]["snapshot_date"]]
    if not covered or [tuple(s) for s in covered["covers"]] != done:
        history, done = None, []
    later = [day for day, _ in states[len(done):]]
    if history is None or later:
        view = per_listing_snapshot(raw.filter(F.col("snapshot_date").isin(later)), OFFER)
        covers = F.array(*[F.struct(F.lit(d).alias("snapshot_date"), F.lit(s).alias("state")) for d, s in states])
        extended = extend_history(history.drop("covers") if history is not None else None, view)
        history = replace_table(extended.withColumn("covers", covers), table_dir)
    return history.select("id", "valid_from", "valid_to", *OFFER, "snapshots")
