"""What happens to listings between scrapes: reviews gained, and adverts that return under a new id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans.listing_places import distance, grid_cubes, has_position
from quarry.plans.listings import per_listing_snapshot, raw_listings


def room_type_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews that listings gained since their scrape before, per snapshot and room type.

    Only some guests write a review, but that holds for all room types, so the
    shares tell what is rented most. A count that fell gained nothing.
    """
    rows = per_listing_snapshot(raw_listings(spark, folder), ["room_type", "number_of_reviews"])
    before = F.lag(F.struct("number_of_reviews")).over(Window.partitionBy("id").orderBy("snapshot_date"))
    gain = F.greatest(F.col("number_of_reviews") - F.col("before.number_of_reviews"), F.lit(0))
    per_type = rows.withColumn("before", before).filter("before is not null").groupBy("snapshot_date", "room_type").agg(
        F.count("*").alias("listings"), F.sum(gain).alias("new_reviews"))
    whole = F.sum("new_reviews").over(Window.partitionBy("snapshot_date"))
    return per_type.select("*", (F.col("new_reviews") / F.col("listings")).alias("reviews_per_listing"),
                           F.try_divide("new_reviews", whole).alias("share"))


def returned_listings(scrapes: DataFrame, metres: int = 150) -> DataFrame:
    """Pairs of an id that left and the new id under which it came back.

    ``scrapes`` has one row per id and snapshot. Both ids have the same host and
    room type, and the new one first appears after the old one was last seen,
    at most ``metres`` away. Each id takes part once: a pair counts if the old
    id is the one that left last among those the new id could follow, and the
    new id the first to come among those that could follow the old one. The
    nearer place and then the smaller id settle ties.

    Only ids in the same or touching cubes of a grid are compared, so a host of
    many listings isn't compared with itself as a whole.
    """
    place = F.struct("snapshot_date", "host_id", "room_type", "latitude", "longitude", "price")
    ids = scrapes.groupBy("id").agg(F.min_by(place, "snapshot_date").alias("first"),
                                    F.max_by(place, "snapshot_date").alias("last"))
    cubes = grid_cubes(metres + 1)

    def end(name: str, prefix: str) -> DataFrame:
        rows = ids.select("id", f"{name}.*").filter(has_position()).withColumns(cubes)
        return rows.select("host_id", "room_type", *cubes, *[
            F.col(c).alias(f"{prefix}_{c}") for c in ("id", "snapshot_date", "latitude", "longitude", "price")])

    left = end("last", "old")
    for axis in cubes:
        left = left.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    apart = F.floor(distance("old_latitude", "old_longitude", "new_latitude", "new_longitude"))
    pairs = left.join(end("first", "new"), ["host_id", "room_type", *cubes]).filter(
        "old_snapshot_date < new_snapshot_date").withColumn("distance_m", apart).filter(F.col("distance_m") <= metres)
    followed = pairs.groupBy("new_id").agg(F.max_by(
        F.struct("old_id", "host_id", F.col("old_snapshot_date").alias("left_on"),
                 F.col("new_snapshot_date").alias("returned_on"), "distance_m", "old_price", "new_price"),
        F.struct("old_snapshot_date", -F.col("distance_m"), -F.col("old_id"))).alias("pair"))
    follower = pairs.groupBy("old_id").agg(F.min(F.struct("new_snapshot_date", "distance_m", "new_id"))["new_id"].alias("new_id"))
    return followed.select("new_id", "pair.*").join(follower, ["old_id", "new_id"]).select(
        "old_id", "new_id", "host_id", "left_on", "returned_on", "distance_m", "old_price", "new_price")


def relisted(spark: SparkSession, folder: str) -> DataFrame:
    """Listings that left and came back under a new id."""
    return returned_listings(per_listing_snapshot(
        raw_listings(spark, folder), ["host_id", "room_type", "latitude", "longitude", "price"]))
