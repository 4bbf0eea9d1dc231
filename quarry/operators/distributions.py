"""Tables behind histograms, box plots and maps.

Two-pass operators (statistics first, then rows against them) join the
per-group statistics back to the rows. Global statistics are a single row and
are broadcast; grouped statistics have one row per group and are joined on
the group key, which Spark broadcasts when adaptive execution sees it small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.stats import exact_quantiles, fences_from, match_groups, quantiles_of_counts, ranged_counts

_GLOBAL = "_all"


def _with_group(df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str], bool]:
    """Give a global computation a constant key so it joins like a grouped one."""
    if by:
        return df, list(by), False
    return df.withColumn(_GLOBAL, F.lit(0)), [_GLOBAL], True


def _join_stats(df: DataFrame, stats: DataFrame, keys: list[str], small: bool) -> DataFrame:
    # Small means one row, or one for each column of a table.
    right = F.broadcast(stats) if small else stats
    return df.join(right, keys, "inner")


def bin_edge(lo: Column, hi: Column, i: Column | int, bins: int) -> Column:
    """Edge i of ``bins`` equal-width bins: lo + i*(hi - lo)/bins, evaluated left to right."""
    i = F.lit(i) if isinstance(i, int) else i
    return lo + i * (hi - lo) / F.lit(float(bins))


def bin_index(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Number of interior edges (i = 1..bins-1) that are <= x."""
    terms = [F.when(bin_edge(lo, hi, i, bins) <= x, F.lit(1)).otherwise(F.lit(0))
             for i in range(1, bins)]
    if not terms:
        return F.lit(0)
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def histogram(df: DataFrame, col: str, bins: int = 10, by: Sequence[str] = (),
              few_groups: bool = False) -> DataFrame:
    """Equal-width histogram per group, empty bins included.

    Edges are lo + i*(hi - lo)/bins over the non-null min lo and max hi;
    bins are half-open except the last; a constant column uses [v-0.5, v+0.5].
    A group with no non-null value gives no rows. ``few_groups`` states that the
    groups are few at any size of table, so their ranges are broadcast and the
    rows stay in place. Output: by..., bin, lower, upper, count.
    """
    data, keys, global_ = _with_group(df.select(*by, F.col(col).cast("double").alias("_x")), by)
    data = data.filter(F.col("_x").isNotNull())
    raw = data.groupBy(*keys).agg(F.min("_x").alias("_min"), F.max("_x").alias("_max"))
    constant = F.col("_min") == F.col("_max")
    stats = raw.select(
        *keys,
        F.when(constant, F.col("_min") - 0.5).otherwise(F.col("_min")).alias("_lo"),
        F.when(constant, F.col("_max") + 0.5).otherwise(F.col("_max")).alias("_hi"))
    lo, hi = F.col("_lo"), F.col("_hi")
    binned = _join_stats(data, stats, keys, global_ or few_groups).select(
        *keys, bin_index(F.col("_x"), lo, hi, bins).alias("bin"))
    counts = binned.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = stats.select(*keys, "_lo", "_hi",
                        F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, keys + ["bin"], "left").select(
        *[F.col(b) for b in by],
        F.col("bin").cast("int"),
        bin_edge(lo, hi, F.col("bin"), bins).alias("lower"),
        bin_edge(lo, hi, F.col("bin") + 1, bins).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))
    return out


def histogram_all(df: DataFrame, cols: Sequence[str], bins: int = 15,
                  label: str = "column_name") -> DataFrame:
    """Histograms of several numeric columns: unpivot to (label, value), then bin per label."""
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias(label), F.col(c).cast("double").alias("_value")) for c in cols])))
    return histogram(long, "_value", bins, by=[label], few_groups=True)


def box_stats(df: DataFrame, col: str, by: Sequence[str] = (), k: float = 1.5) -> DataFrame:
    """Box-plot statistics per group: n, q1, median, q3, whiskers, outlier count.

    Whiskers end at the furthest values inside the fences but never inside the
    box: lower_whisker = min(q1, smallest value >= lower), upper_whisker =
    max(q3, largest value <= upper). Outliers are values outside the fences.
    All of it comes from the counts of distinct values, so the rows themselves
    are not brought to their group.
    """
    data, keys, global_ = _with_group(df.select(*by, F.col(col).alias("_x")), by)
    counts = ranged_counts(data, "_x", keys)
    q = quantiles_of_counts(counts, [0.25, 0.5, 0.75], keys)
    _, lower, upper = fences_from(F.col("q")[0], F.col("q")[2], k)
    stats = q.select(*keys, "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                     F.col("q")[2].alias("q3"), lower.alias("_lower"), upper.alias("_upper"))
    x = F.col("_v")
    boxes = match_groups(counts, stats, keys, few=global_).groupBy(*keys, "n", "q1", "median", "q3").agg(
        F.min(F.when(x >= F.col("_lower"), x)).alias("_inner_lo"),
        F.max(F.when(x <= F.col("_upper"), x)).alias("_inner_hi"),
        F.sum(F.when((x < F.col("_lower")) | (x > F.col("_upper")), F.col("_w")).otherwise(0)).alias("_out"))
    return boxes.select(
        *[F.col(b) for b in by], F.col("n").cast("bigint"), "q1", "median", "q3",
        F.least(F.col("q1"), F.col("_inner_lo")).alias("lower_whisker"),
        F.greatest(F.col("q3"), F.col("_inner_hi")).alias("upper_whisker"),
        F.col("_out").cast("bigint").alias("outlier_count"))


def outlier_rows(df: DataFrame, col: str, by: Sequence[str] = (), k: float = 1.5) -> DataFrame:
    """Rows whose ``col`` lies outside their group's Tukey fences, with lower and upper."""
    data, keys, global_ = _with_group(df, by)
    q = exact_quantiles(data, col, [0.25, 0.75], keys)
    _, lower, upper = fences_from(F.col("q")[0], F.col("q")[1], k)
    fences = q.select(*keys, lower.alias("lower"), upper.alias("upper"))
    joined = _join_stats(data, fences, keys, global_)
    x = F.col(col)
    out = joined.filter((x < F.col("lower")) | (x > F.col("upper")))
    return out.drop(_GLOBAL) if global_ else out


def geo_grid(df: DataFrame, lon: str, lat: str, measure: str, cell_degrees: float = 0.01,
             decimals: int = 5) -> DataFrame:
    """Count and mean of ``measure`` per square map cell.

    Coordinates are first fixed at ``decimals`` decimal places (rounded to the
    nearest integer of value * 10^decimals) so that cell edges do not depend
    on binary rounding; the cell is floor(fixed / (cell_degrees * 10^decimals)).
    """
    scale = 10 ** decimals
    per_cell = int(round(cell_degrees * scale))
    fixed_lon = F.round(F.col(lon) * F.lit(scale)).cast("bigint")
    fixed_lat = F.round(F.col(lat) * F.lit(scale)).cast("bigint")
    cells = df.filter(F.col(lon).isNotNull() & F.col(lat).isNotNull()).select(
        F.floor(fixed_lon / F.lit(per_cell)).cast("bigint").alias("cell_x"),
        F.floor(fixed_lat / F.lit(per_cell)).cast("bigint").alias("cell_y"),
        F.col(measure))
    return cells.groupBy("cell_x", "cell_y").agg(
        F.count(F.lit(1)).cast("bigint").alias("listing_count"),
        F.avg(F.col(measure)).alias("mean_price"))
