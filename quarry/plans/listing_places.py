"""Jobs on where listings lie: repaired positions, and prices nearby."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans.listings import per_listing_snapshot, raw_listings, snapshot_view
from quarry.session import new_run_dir
from quarry.sources.commits import replace_table
from quarry.sources.tables import read_table

EARTH_RADIUS = 6_371_000.0


def has_position() -> Column:
    """Scrapes without a position carry 0 for both coordinates."""
    return (F.col("latitude") != 0) | (F.col("longitude") != 0)


def distance(lat: str, lon: str, other_lat: str, other_lon: str) -> Column:
    """Great-circle distance of two positions in metres."""
    lat, lon, other_lat, other_lon = (F.radians(c) for c in (lat, lon, other_lat, other_lon))
    half = F.pow(F.sin((other_lat - lat) / 2), 2) + F.cos(lat) * F.cos(other_lat) * F.pow(F.sin((other_lon - lon) / 2), 2)
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(half))


def grid_cubes(metres: float) -> dict[str, Column]:
    """The cube of a grid through the globe that a position lies in; places within ``metres`` are at most one cube apart."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    # Slightly wider than the distance, so that rounding can't put neighbours two cubes apart.
    side = EARTH_RADIUS / (metres * 1.001)
    cube = {"_x": F.cos(lat) * F.cos(lon), "_y": F.cos(lat) * F.sin(lon), "_z": F.sin(lat)}
    return {name: F.floor(axis * side) for name, axis in cube.items()}


def repair_locations(scrapes: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Fill a missing borough and an unknown position of each scrape (one per id and snapshot).

    A position comes from the scrape ('own'), else from the listing's newest
    snapshot that has one ('other_snapshot'), else from the neighbourhood's
    ('centre'), else it is NULL ('none'). Known values stay.
    """
    position = F.when(has_position(), F.struct("latitude", "longitude"))
    newest = F.max_by(position, F.when(has_position(), F.col("snapshot_date"))).over(Window.partitionBy("id"))
    places = neighbourhoods.select("neighbourhood", F.col("neighbourhood_group").alias("_group"),
                                   F.struct("latitude", "longitude").alias("_centre"))
    found = scrapes.select("*", position.alias("_own"), newest.alias("_other")).join(places, "neighbourhood", "left")
    place = F.coalesce("_own", "_other", "_centre")
    source = (F.when(F.col("_own").isNotNull(), "own").when(F.col("_other").isNotNull(), "other_snapshot")
              .when(F.col("_centre").isNotNull(), "centre").otherwise("none"))
    return found.select("id", "snapshot_date", F.coalesce("neighbourhood_group", "_group").alias("neighbourhood_group"),
                        place["latitude"].alias("latitude"), place["longitude"].alias("longitude"),
                        source.alias("position_source"))


def location_repair(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write all scrapes with boroughs and positions repaired, and read them back."""
    scrapes = per_listing_snapshot(raw_listings(spark, folder),
                                   ["neighbourhood", "neighbourhood_group", "latitude", "longitude"])
    repaired = repair_locations(scrapes, read_table(spark, folder, "neighbourhoods"))
    return replace_table(repaired, out_dir or new_run_dir(spark, "listings_located"))


def nearby_price(spark: SparkSession, folder: str, snapshot: str | None = None, metres: float = 300.0) -> DataFrame:
    """Each listing's price against the mean of others of its room type within ``metres``.

    Listings at the same point are summed first, so a point with many listings
    meets its surroundings once. Points are compared if they lie in the same or
    touching cubes of a grid laid through the globe, which works at any latitude.
    """
    columns = ["room_type", "latitude", "longitude", "price"]
    view = snapshot_view(raw_listings(spark, folder), snapshot, columns).filter(has_position())
    spot = columns[:3]
    cube = grid_cubes(metres)
    spots = view.groupBy(*spot).agg(F.count(F.lit(1)).alias("_n"), F.sum("price").alias("_sum")).withColumns(cube)
    around = spots.select("room_type", F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"), "_n", "_sum", *cube)
    centres = spots.select(*spot, *cube)
    for axis in cube:
        centres = centres.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    near = centres.join(around, ["room_type", *cube]).filter(
        distance("latitude", "longitude", "_lat", "_lon") <= metres)
    totals = near.groupBy(*spot).agg(F.sum("_n").alias("_n"), F.sum("_sum").alias("_sum"))
    mean = F.try_divide(F.col("_sum") - F.col("price"), F.col("nearby"))
    return view.join(totals, spot).withColumn("nearby", F.col("_n") - 1).withColumn("nearby_mean_price", mean).select(
        "id", "price", "nearby", "nearby_mean_price", F.try_divide("price", "nearby_mean_price").alias("price_ratio"))


# --- a map that adapts to density -----------------------------------------------------------

#: The map's side is 2 to this power, in steps of 0.00001 degrees from longitude -180 and latitude -90.
MAP_LEVELS = 26


def density_cells(points: DataFrame, most: int = 50) -> DataFrame:
    """Split a square map into four again and again wherever a square holds over ``most`` points.

    Needs columns x, y (whole numbers from 0 to below 2**26) and price. Returns
    the squares that aren't split and hold a point. Points of one position
    can't be parted, so they may exceed the limit in a square of side 1.
    Counts of single positions are made first, and those of all levels from
    them, so a dense place reaches the larger squares as a few sums.
    """
    places = points.groupBy("x", "y").agg(F.count("*").alias("n"), F.sum("price").alias("total"))
    cell = lambda level: F.struct(
        F.lit(level).alias("level"), F.shiftright("x", MAP_LEVELS - level).alias("cell_x"),
        F.shiftright("y", MAP_LEVELS - level).alias("cell_y"))
    cells = places.select("n", "total", F.inline(F.array(*[cell(level) for level in range(MAP_LEVELS + 1)]))).groupBy(
        "level", "cell_x", "cell_y").agg(F.sum("n").alias("listings"), F.sum("total").alias("total"))
    split = cells.filter((F.col("listings") > most) & (F.col("level") < MAP_LEVELS)).select(
        (F.col("level") + 1).alias("_level"), F.col("cell_x").alias("_x"), F.col("cell_y").alias("_y"))
    inside = (F.col("level") == F.col("_level")) & (F.shiftright("cell_x", 1) == F.col("_x")) & (
        F.shiftright("cell_y", 1) == F.col("_y"))
    reached = cells.filter("level > 0").join(split, inside, "left_semi").unionByName(cells.filter("level = 0"))
    return reached.filter((F.col("listings") <= most) | (F.col("level") == MAP_LEVELS)).select(
        "level", "cell_x", "cell_y", "listings", (F.col("total") / F.col("listings")).alias("mean_price"))


def density_map(spark: SparkSession, folder: str, snapshot: str | None = None) -> DataFrame:
    """A price map of a snapshot whose squares are small where listings are dense and large where they are few."""
    view = snapshot_view(raw_listings(spark, folder), snapshot, ["latitude", "longitude", "price"])
    steps = lambda c, offset: F.round(F.col(c) * 100_000 + offset).cast("bigint")
    return density_cells(view.select(steps("longitude", 18_000_000).alias("x"), steps("latitude", 9_000_000).alias("y"),
                                     "price"))
