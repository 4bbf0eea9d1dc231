"""Reference SQL (DuckDB dialect) for the listing queries, used to test the Spark jobs.

Each constant computes the same result as the job of the same name in
``quarry.plans.listings`` (or ``listing_tables``), over views named after the
tables. Tests run both and compare.
"""

from __future__ import annotations

from quarry.plans.listings import CORR_COLUMNS, NUMERIC_COLUMNS, VALIDATION_RULES

#: The latest snapshot, one row per listing (latest scrape wins).
SNAPSHOT_VIEW_CTE = """snap AS (
    SELECT * FROM listing_snapshots
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM listing_snapshots)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY scraped_at DESC) = 1
)"""

#: One row per (listing, snapshot), latest scrape wins.
PER_SNAPSHOT_CTE = """per_snap AS (
    SELECT * FROM listing_snapshots
    QUALIFY row_number() OVER (PARTITION BY id, snapshot_date ORDER BY scraped_at DESC) = 1
)"""

ALL_COLUMNS = ["id", "name", "host_id", "host_name", "neighbourhood_group", "neighbourhood",
               "latitude", "longitude", "room_type", "price", "minimum_nights", "number_of_reviews",
               "last_review", "reviews_per_month", "calculated_host_listings_count",
               "availability_365", "snapshot_date", "scraped_at"]
DOUBLE_COLUMNS = {"latitude", "longitude", "reviews_per_month"}


def _missing(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if c in DOUBLE_COLUMNS else f"{c} IS NULL"


EXPENSIVE_NEIGHBOURHOODS_SQL = f"""
WITH {SNAPSHOT_VIEW_CTE},
g AS (SELECT neighbourhood, avg(price) AS mean_price, count(*)::BIGINT AS listing_count
      FROM snap GROUP BY neighbourhood HAVING count(*) >= 1)
SELECT CAST(row_number() OVER (ORDER BY mean_price DESC, neighbourhood) AS INTEGER) AS rank,
       neighbourhood, mean_price, listing_count
FROM g QUALIFY rank <= 10
"""

BOROUGH_MEAN_PRICE_SQL = f"""
WITH {SNAPSHOT_VIEW_CTE}
SELECT neighbourhood_group, avg(price) AS mean_price, count(*)::BIGINT AS listing_count
FROM snap WHERE neighbourhood_group IS NOT NULL GROUP BY neighbourhood_group
"""

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {i + 1}::INTEGER AS position, "
    f"count(*) FILTER (WHERE {_missing(c)})::BIGINT AS null_count, "
    f"count(*) FILTER (WHERE {_missing(c)}) / count(*) AS null_fraction FROM listing_snapshots"
    for i, c in enumerate(ALL_COLUMNS))

SNAPSHOT_NULL_TREND_SQL = "\nUNION ALL\n".join(
    f"SELECT snapshot_date, '{c}' AS column_name, count(*)::BIGINT AS rows, "
    f"count(*) FILTER (WHERE {_missing(c)})::BIGINT AS null_count, "
    f"count(*) FILTER (WHERE {_missing(c)}) / count(*) AS null_fraction "
    f"FROM listing_snapshots GROUP BY snapshot_date"
    for c in ALL_COLUMNS)

DESCRIBE_SQL = f"WITH {SNAPSHOT_VIEW_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c})::BIGINT AS count, avg({c}::DOUBLE) AS mean, "
    f"stddev_samp({c}::DOUBLE) AS std, min({c})::DOUBLE AS min, "
    f"quantile_cont({c}::DOUBLE, 0.25) AS q25, quantile_cont({c}::DOUBLE, 0.5) AS q50, "
    f"quantile_cont({c}::DOUBLE, 0.75) AS q75, max({c})::DOUBLE AS max FROM snap"
    for c in NUMERIC_COLUMNS)


def _corr_pair(x: str, y: str) -> str:
    both = f"{x} IS NOT NULL AND {y} IS NOT NULL"
    return (f"SELECT '{x}' AS col_x, '{y}' AS col_y, "
            f"CASE WHEN count(*) FILTER (WHERE {both}) >= 2 AND NOT isnan(corr({x}, {y})) "
            f"THEN corr({x}, {y}) END AS corr, count(*) FILTER (WHERE {both})::BIGINT AS n FROM snap")


CORR_MATRIX_SQL = f"WITH {SNAPSHOT_VIEW_CTE}\n" + "\nUNION ALL\n".join(
    _corr_pair(x, y) for x in CORR_COLUMNS for y in CORR_COLUMNS)


def histogram_sql(source: str, value: str, bins: int, label: str | None = None) -> str:
    """Equal-width histogram of ``value`` over ``source`` (a CTE name), empty bins included."""
    lab = f"'{label}' AS column_name, " if label else ""
    return f"""(WITH vals AS (SELECT {value}::DOUBLE AS x FROM {source} WHERE {value} IS NOT NULL),
    st AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
                  CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
           FROM vals HAVING count(*) > 0),
    b AS (SELECT (SELECT count(*) FROM range(1, {bins}) e(i), st
                  WHERE st.lo + e.i::DOUBLE * (st.hi - st.lo) / {bins} <= vals.x) AS bin
          FROM vals),
    c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin)
    SELECT {lab}g.i::INTEGER AS bin, st.lo + g.i::DOUBLE * (st.hi - st.lo) / {bins} AS lower,
           st.lo + (g.i + 1)::DOUBLE * (st.hi - st.lo) / {bins} AS upper,
           coalesce(c.n, 0)::BIGINT AS count
    FROM st, range(0, {bins}) g(i) LEFT JOIN c ON c.bin = g.i)"""


HISTOGRAMS_SQL = f"WITH {SNAPSHOT_VIEW_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT * FROM {histogram_sql('snap', c, 15, c)}" for c in NUMERIC_COLUMNS)

GEO_GRID_SQL = f"""
WITH {SNAPSHOT_VIEW_CTE}
SELECT floor(round(longitude * 100000) / 1000)::BIGINT AS cell_x,
       floor(round(latitude * 100000) / 1000)::BIGINT AS cell_y,
       count(*)::BIGINT AS listing_count, avg(price) AS mean_price
FROM snap WHERE latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY 1, 2
"""

PREVIEW_SQL = f"""
WITH {SNAPSHOT_VIEW_CTE}
SELECT id, name, host_name, neighbourhood, room_type, price FROM snap ORDER BY id LIMIT 5
"""

ROOM_TYPE_COUNTS_SQL = f"""
WITH {SNAPSHOT_VIEW_CTE}
SELECT room_type, count(*)::BIGINT AS listing_count FROM snap
WHERE room_type IS NOT NULL GROUP BY room_type
"""

ROOM_TYPE_SHARES_SQL = f"""
WITH {SNAPSHOT_VIEW_CTE}
SELECT room_type, count(*) / (SELECT count(*) FROM snap) AS share FROM snap
WHERE room_type IS NOT NULL GROUP BY room_type
"""

ROOM_TYPE_BY_BOROUGH_SHARES_SQL = f"""
WITH {SNAPSHOT_VIEW_CTE},
tot AS (SELECT neighbourhood_group, count(*) AS n FROM snap
        WHERE neighbourhood_group IS NOT NULL GROUP BY neighbourhood_group)
SELECT s.neighbourhood_group, s.room_type, count(*)::BIGINT AS listings, count(*) / any_value(tot.n) AS share
FROM snap s JOIN tot USING (neighbourhood_group)
WHERE s.room_type IS NOT NULL GROUP BY s.neighbourhood_group, s.room_type
"""

NEIGHBOURHOOD_LISTING_COUNT_SQL = f"""
WITH {SNAPSHOT_VIEW_CTE},
top AS (SELECT neighbourhood FROM snap GROUP BY neighbourhood
        ORDER BY avg(price) DESC, neighbourhood LIMIT 1)
SELECT top.neighbourhood, (SELECT count(*) FROM snap WHERE snap.neighbourhood = top.neighbourhood)::BIGINT
       AS listing_count
FROM top
"""

NEIGHBOURHOOD_LISTINGS_SQL = f"""
WITH {SNAPSHOT_VIEW_CTE}
SELECT * FROM snap WHERE neighbourhood = (
    SELECT neighbourhood FROM snap GROUP BY neighbourhood ORDER BY avg(price) DESC, neighbourhood LIMIT 1)
"""

COLUMN_MEANS_SQL = f"""
WITH {SNAPSHOT_VIEW_CTE}
SELECT avg(price) AS mean_price, avg(minimum_nights) AS mean_minimum_nights FROM snap
"""

SORTED_BY_REVIEW_RATE_SQL = f"""
WITH {SNAPSHOT_VIEW_CTE}
SELECT row_number() OVER (ORDER BY reviews_per_month DESC NULLS LAST, id)::BIGINT AS position,
       id, reviews_per_month FROM snap
"""

_QUARTILES = """quantile_cont(price::DOUBLE, 0.25) AS q1, quantile_cont(price::DOUBLE, 0.5) AS median,
       quantile_cont(price::DOUBLE, 0.75) AS q3"""

BOX_STATS_BY_BOROUGH_SQL = f"""
WITH {SNAPSHOT_VIEW_CTE},
q AS (SELECT neighbourhood_group, count(price)::BIGINT AS n, {_QUARTILES}
      FROM snap WHERE neighbourhood_group IS NOT NULL GROUP BY neighbourhood_group),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.neighbourhood_group, f.n, f.q1, f.median, f.q3,
       least(f.q1, min(s.price) FILTER (WHERE s.price >= f.lo)) AS lower_whisker,
       greatest(f.q3, max(s.price) FILTER (WHERE s.price <= f.hi)) AS upper_whisker,
       count(*) FILTER (WHERE s.price < f.lo OR s.price > f.hi)::BIGINT AS outlier_count
FROM f JOIN snap s USING (neighbourhood_group)
GROUP BY f.neighbourhood_group, f.n, f.q1, f.median, f.q3
"""

PRICE_OUTLIERS_BY_BOROUGH_SQL = f"""
WITH {SNAPSHOT_VIEW_CTE},
q AS (SELECT neighbourhood_group, {_QUARTILES}
      FROM snap WHERE neighbourhood_group IS NOT NULL GROUP BY neighbourhood_group),
f AS (SELECT neighbourhood_group, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q)
SELECT s.id, s.neighbourhood_group, s.price, f.lower, f.upper
FROM snap s JOIN f USING (neighbourhood_group)
WHERE s.price < f.lower OR s.price > f.upper
"""

HOST_PORTFOLIO_SIZES_SQL = f"""
WITH {PER_SNAPSHOT_CTE},
tot AS (SELECT snapshot_date, count(*) AS n FROM per_snap GROUP BY snapshot_date)
SELECT p.snapshot_date, p.host_id, count(*)::BIGINT AS listings, count(*) / any_value(tot.n) AS share
FROM per_snap p JOIN tot USING (snapshot_date) GROUP BY p.snapshot_date, p.host_id
"""

HOST_COUNT_CHECK_SQL = f"""
WITH {PER_SNAPSHOT_CTE}
SELECT snapshot_date, host_id, count(DISTINCT id)::BIGINT AS counted,
       min(calculated_host_listings_count) AS reported_min,
       max(calculated_host_listings_count) AS reported_max
FROM per_snap GROUP BY snapshot_date, host_id
HAVING min(calculated_host_listings_count) <> count(DISTINCT id)
    OR max(calculated_host_listings_count) <> count(DISTINCT id)
"""

#: Each validity rule as a condition on a listing row joined to its reference
#: neighbourhood (ref_name, ref_group are NULL when the neighbourhood is unknown).
_RULE_SQL = {
    "price_not_positive": "price <= 0",
    "availability_range": "availability_365 < 0 OR availability_365 > 365",
    "zero_position": "latitude = 0 AND longitude = 0",
    "unknown_neighbourhood": "ref_name IS NULL",
    "group_mismatch": "ref_name IS NOT NULL AND neighbourhood_group IS NOT NULL "
                      "AND neighbourhood_group <> ref_group",
    "review_gap": "(number_of_reviews > 0 AND last_review IS NULL) "
                  "OR (number_of_reviews = 0 AND last_review IS NOT NULL)",
    "review_after_snapshot": "last_review > snapshot_date",
}

VALIDATION_REPORT_SQL = f"""
WITH {PER_SNAPSHOT_CTE},
j AS (SELECT p.*, n.neighbourhood AS ref_name, n.neighbourhood_group AS ref_group
      FROM per_snap p LEFT JOIN neighbourhoods n ON p.neighbourhood = n.neighbourhood),
flags AS (
""" + "\n    UNION ALL\n".join(
    f"    SELECT snapshot_date, '{r}' AS rule FROM j WHERE coalesce({_RULE_SQL[r]}, false)"
    for r in VALIDATION_RULES) + """
)
SELECT snapshot_date, rule, count(*)::BIGINT AS violations FROM flags GROUP BY snapshot_date, rule
"""

DUPLICATE_AUDIT_SQL = """
WITH d AS (SELECT DISTINCT * FROM listing_snapshots),
tot AS (SELECT snapshot_date, count(*)::BIGINT AS rows FROM listing_snapshots GROUP BY snapshot_date),
dd AS (SELECT snapshot_date, count(*) AS distinct_rows,
              count(*) FILTER (WHERE scraped_at >= snapshot_date::TIMESTAMP + INTERVAL 7 DAY)::BIGINT
                  AS late_rows
       FROM d GROUP BY snapshot_date),
rs AS (SELECT snapshot_date, count(*) FILTER (WHERE k > 1)::BIGINT AS rescraped_ids
       FROM (SELECT snapshot_date, id, count(DISTINCT scraped_at) AS k FROM d GROUP BY 1, 2)
       GROUP BY snapshot_date)
SELECT tot.snapshot_date, tot.rows, (tot.rows - dd.distinct_rows)::BIGINT AS exact_repeats,
       rs.rescraped_ids, dd.late_rows
FROM tot JOIN dd USING (snapshot_date) JOIN rs USING (snapshot_date)
"""

NEIGHBOURHOOD_PRICE_TREND_SQL = f"""
WITH {PER_SNAPSHOT_CTE}
SELECT neighbourhood, snapshot_date, count(*)::BIGINT AS listings, avg(price) AS mean_price
FROM per_snap GROUP BY neighbourhood, snapshot_date
"""

SNAPSHOT_LOAD_SQL = f"""
WITH {PER_SNAPSHOT_CTE}
SELECT id, name, host_id, host_name, neighbourhood_group, neighbourhood, latitude, longitude,
       room_type, price, minimum_nights, number_of_reviews, CAST(last_review AS DATE) AS last_review,
       reviews_per_month, calculated_host_listings_count, availability_365,
       CAST(snapshot_date AS DATE) AS snapshot_date, scraped_at
FROM per_snap
"""

CURRENT_UPSERT_SQL = f"""
WITH {PER_SNAPSHOT_CTE},
span AS (SELECT id, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen
         FROM per_snap GROUP BY id),
latest AS (SELECT * FROM per_snap QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_date DESC) = 1)
SELECT l.id, l.name, l.host_id, l.neighbourhood_group, l.neighbourhood, l.room_type, l.price,
       l.number_of_reviews, l.availability_365, CAST(s.first_seen AS DATE) AS first_seen,
       CAST(s.last_seen AS DATE) AS last_seen,
       s.last_seen = (SELECT max(snapshot_date) FROM listing_snapshots) AS active
FROM latest l JOIN span s USING (id)
"""

STREAM_SNAPSHOT_COUNTS_SQL = f"""
WITH {PER_SNAPSHOT_CTE}
SELECT snapshot_date, neighbourhood_group, count(*)::BIGINT AS listings
FROM per_snap GROUP BY snapshot_date, neighbourhood_group
"""

HOST_CHURN_SQL = f"""
WITH {PER_SNAPSHOT_CTE},
hosts AS (SELECT DISTINCT snapshot_date, host_id FROM per_snap),
ord AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous
        FROM (SELECT DISTINCT snapshot_date FROM hosts)),
cnt AS (SELECT snapshot_date, count(*) AS n FROM hosts GROUP BY snapshot_date)
SELECT o.snapshot_date, o.previous, c.n::BIGINT AS hosts,
       (SELECT count(*) FROM hosts h WHERE h.snapshot_date = o.snapshot_date
          AND h.host_id NOT IN (SELECT host_id FROM hosts p WHERE p.snapshot_date = o.previous))::BIGINT
           AS new_hosts,
       (SELECT count(*) FROM hosts p WHERE p.snapshot_date = o.previous
          AND p.host_id NOT IN (SELECT host_id FROM hosts h WHERE h.snapshot_date = o.snapshot_date))::BIGINT
           AS gone_hosts,
       (SELECT count(*) FROM hosts h WHERE h.snapshot_date = o.snapshot_date
          AND h.host_id IN (SELECT host_id FROM hosts p WHERE p.snapshot_date = o.previous))::BIGINT
           AS kept_hosts
FROM ord o JOIN cnt c USING (snapshot_date)
WHERE o.previous IS NOT NULL
"""

LOCATION_REPAIR_SQL = f"""
WITH {PER_SNAPSHOT_CTE},
known AS (SELECT id, latitude, longitude FROM per_snap WHERE latitude <> 0 OR longitude <> 0
          QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_date DESC) = 1),
found AS (SELECT s.id, s.snapshot_date, coalesce(s.neighbourhood_group, n.neighbourhood_group) AS neighbourhood_group,
                 CASE WHEN s.latitude <> 0 OR s.longitude <> 0 THEN 'own' WHEN k.id IS NOT NULL THEN 'other_snapshot'
                      WHEN n.neighbourhood IS NOT NULL THEN 'centre' ELSE 'none' END AS position_source,
                 s.latitude AS own_lat, s.longitude AS own_lon, k.latitude AS other_lat, k.longitude AS other_lon,
                 n.latitude AS centre_lat, n.longitude AS centre_lon
          FROM per_snap s LEFT JOIN known k ON s.id = k.id LEFT JOIN neighbourhoods n ON s.neighbourhood = n.neighbourhood)
SELECT id, snapshot_date, neighbourhood_group,
       CASE position_source WHEN 'own' THEN own_lat WHEN 'other_snapshot' THEN other_lat ELSE centre_lat END AS latitude,
       CASE position_source WHEN 'own' THEN own_lon WHEN 'other_snapshot' THEN other_lon ELSE centre_lon END AS longitude,
       position_source
FROM found
"""

NEARBY_PRICE_SQL = f"""
WITH {SNAPSHOT_VIEW_CTE},
placed AS (SELECT * FROM snap WHERE latitude <> 0 OR longitude <> 0),
near AS (SELECT a.id, count(*) AS nearby, avg(b.price) AS mean FROM placed a JOIN placed b
         ON a.room_type = b.room_type AND a.id <> b.id AND abs(a.latitude - b.latitude) < 0.003
         WHERE 2 * 6371000 * asin(sqrt(sin(radians(b.latitude - a.latitude) / 2) ** 2 + cos(radians(a.latitude))
               * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2)) <= 300
         GROUP BY a.id)
SELECT id, price, coalesce(nearby, 0) AS nearby, mean, CASE WHEN mean <> 0 THEN price / mean END AS price_ratio
FROM placed LEFT JOIN near USING (id)
"""

OFFER_HISTORY_SQL = f"""
WITH {PER_SNAPSHOT_CTE},
marked AS (SELECT id, snapshot_date, (host_id, room_type, price, minimum_nights) IS DISTINCT FROM
                  lag((host_id, room_type, price, minimum_nights)) OVER (PARTITION BY id ORDER BY snapshot_date) AS starts,
                  host_id, room_type, price, minimum_nights FROM per_snap),
runs AS (SELECT *, sum(starts::INTEGER) OVER (PARTITION BY id ORDER BY snapshot_date) AS run FROM marked),
periods AS (SELECT id, run, min(snapshot_date) AS valid_from, any_value(host_id) AS host_id, any_value(room_type) AS room_type,
                   any_value(price) AS price, any_value(minimum_nights) AS minimum_nights, count(*) AS snapshots
            FROM runs GROUP BY id, run)
SELECT id, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to,
       host_id, room_type, price, minimum_nights, snapshots FROM periods
"""

EXACT_PRICE_PERCENTILES_SQL = f"""
WITH {PER_SNAPSHOT_CTE},
prices AS (SELECT 'listed' AS series, price::DOUBLE AS price FROM per_snap
           UNION ALL SELECT 'quoted', price FROM (SELECT DISTINCT quote_id, price FROM listing_quotes)),
sorted AS (SELECT series, count(*) AS n, list(price ORDER BY price) AS v FROM prices
           WHERE price IS NOT NULL AND NOT isnan(price) GROUP BY series),
places AS (SELECT series, pct, n, v, pct * (n - 1) // 100 AS low, (pct * (n - 1) % 100) / 100 AS part
       FROM sorted, generate_series(0, 100) g(pct))
SELECT series, pct, n, v[low + 1] + part * (v[least(low + 1, n - 1) + 1] - v[low + 1]) AS value FROM places
"""

TITLE_WORDS_SQL = r"""
WITH latest AS (SELECT * FROM listing_snapshots
                QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_date DESC, scraped_at DESC) = 1),
words AS (SELECT DISTINCT id, price, lower(unnest(regexp_extract_all(name, '[\p{L}\p{N}]+'))) AS word FROM latest)
SELECT word, count(*) AS listings, avg(price) AS mean_price FROM words GROUP BY word
"""

DENSITY_MAP_SQL = f"""
WITH {SNAPSHOT_VIEW_CTE},
points AS (SELECT round(longitude * 100000 + 18000000)::BIGINT AS x, round(latitude * 100000 + 9000000)::BIGINT AS y, price
           FROM snap),
cells AS (SELECT level::INTEGER AS level, x >> (26 - level)::INTEGER AS cell_x, y >> (26 - level)::INTEGER AS cell_y,
                 count(*) AS listings, avg(price) AS mean_price FROM points, generate_series(0, 26) g(level) GROUP BY ALL)
SELECT * FROM cells c
WHERE (listings <= 50 OR level = 26)
  AND (level = 0 OR EXISTS (FROM cells p WHERE p.level = c.level - 1 AND p.cell_x = c.cell_x >> 1 AND p.cell_y = c.cell_y >> 1
                            AND p.listings > 50))
"""

NEIGHBOURHOOD_FAIR_RANKING_SQL = f"""
WITH {SNAPSHOT_VIEW_CTE},
g AS (SELECT neighbourhood, count(*) AS n, avg(price) AS m FROM snap GROUP BY neighbourhood),
t AS (SELECT count(*) AS rows, avg(price) AS mean, count(DISTINCT neighbourhood) AS groups FROM snap),
w AS (SELECT sum((price - m) ** 2) / (any_value(rows) - any_value(groups)) AS within FROM snap JOIN g USING (neighbourhood), t),
b AS (SELECT greatest(0, (sum(n * (m - mean) ** 2) - (any_value(groups) - 1) * any_value(within))
                         / (any_value(rows) - sum(n * n) / any_value(rows))) AS between_ FROM g, t, w),
f AS (SELECT neighbourhood, n, m, coalesce(mean + (m - mean) * n * between_ / nullif(n * between_ + within, 0), m) AS fair
      FROM g, t, w, b)
SELECT row_number() OVER (ORDER BY fair DESC, neighbourhood) AS rank, neighbourhood, n AS listings, m AS mean_price,
       fair AS fair_price FROM f
"""

ROOM_TYPE_BOOKINGS_SQL = f"""
WITH {PER_SNAPSHOT_CTE},
gains AS (
    SELECT snapshot_date, room_type, row_number() OVER w AS n,
           greatest(number_of_reviews - lag(number_of_reviews) OVER w, 0) AS gain
    FROM per_snap WINDOW w AS (PARTITION BY id ORDER BY snapshot_date)
)
SELECT snapshot_date, room_type, count(*)::BIGINT AS listings, sum(gain)::BIGINT AS new_reviews,
       sum(gain) / count(*) AS reviews_per_listing,
       sum(gain) / nullif(sum(sum(gain)) OVER (PARTITION BY snapshot_date), 0) AS share
FROM gains WHERE n > 1 GROUP BY snapshot_date, room_type
"""

RELISTED_SQL = f"""
WITH {PER_SNAPSHOT_CTE},
ends AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY snapshot_date) AS up,
           row_number() OVER (PARTITION BY id ORDER BY snapshot_date DESC) AS down
    FROM per_snap
),
pairs AS (
    SELECT o.id AS old_id, n.id AS new_id, o.host_id, o.snapshot_date AS left_on, n.snapshot_date AS returned_on,
           floor(2 * 6371000 * asin(sqrt(sin(radians(n.latitude - o.latitude) / 2) ** 2 + cos(radians(o.latitude))
               * cos(radians(n.latitude)) * sin(radians(n.longitude - o.longitude) / 2) ** 2)))::BIGINT AS distance_m,
           o.price AS old_price, n.price AS new_price
    FROM ends o JOIN ends n ON o.host_id = n.host_id AND o.room_type = n.room_type AND o.snapshot_date < n.snapshot_date
    WHERE o.down = 1 AND n.up = 1 AND (o.latitude <> 0 OR o.longitude <> 0) AND (n.latitude <> 0 OR n.longitude <> 0)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY new_id ORDER BY left_on DESC, distance_m, old_id) AS a,
           row_number() OVER (PARTITION BY old_id ORDER BY returned_on, distance_m, new_id) AS b
    FROM pairs WHERE distance_m <= 150
)
SELECT * EXCLUDE (a, b) FROM ranked WHERE a = 1 AND b = 1
"""
