"""Reference SQL (DuckDB dialect) for the price and catalog jobs, used by tests."""

from __future__ import annotations

from quarry.plans.prices import DECIMAL_MEASURES, MEASURES

_TOKENS = "('', 'null', 'NA', 'NaN', 'N/A', 'None')"
_DECIMAL = "'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?'"


_INTEGER = "'[+-]?[0-9]+'"


def _typed(c: str, dtype: str) -> str:
    pattern = _INTEGER if dtype == "BIGINT" else _DECIMAL
    return (f"CASE WHEN {c} IS NULL OR {c} IN {_TOKENS} THEN NULL "
            f"WHEN regexp_full_match({c}, {pattern}) THEN TRY_CAST({c} AS {dtype}) END")


def _valid(c: str, dtype: str) -> str:
    return f"({c} IS NULL OR {c} IN {_TOKENS} OR {_typed(c, dtype)} IS NOT NULL)"


BARS_CTE = """bars AS (
    SELECT ticker, CAST(strptime(trade_date, '%Y-%m-%d') AS DATE) AS trade_date, """ + ", ".join(
    [f"{_typed(c, 'DOUBLE')} AS {c}" for c in DECIMAL_MEASURES]
    + [f"{_typed('volume', 'BIGINT')} AS volume"]) + """
    FROM (SELECT DISTINCT * FROM price_bars)
    WHERE """ + " AND ".join([_valid(c, "DOUBLE") for c in DECIMAL_MEASURES] + [_valid("volume", "BIGINT")]) + """
      AND try_strptime(trade_date, '%Y-%m-%d') IS NOT NULL
)"""

BARS_LOAD_SQL = f"WITH {BARS_CTE} SELECT * FROM bars"

DAILY_COVERAGE_SQL = """
WITH d AS (SELECT DISTINCT * FROM price_bars),
days AS (SELECT ticker, trade_date, bool_or(""" + " AND ".join(f"{c} = 'null'" for c in MEASURES) + """) AS all_null
         FROM d GROUP BY ticker, trade_date)
SELECT ticker, CAST(min(strptime(trade_date, '%Y-%m-%d')) AS DATE) AS first_date,
       CAST(max(strptime(trade_date, '%Y-%m-%d')) AS DATE) AS last_date,
       count(*)::BIGINT AS days, count(*) FILTER (WHERE all_null)::BIGINT AS null_days,
       count(*) FILTER (WHERE all_null) / count(*) AS null_fraction
FROM days GROUP BY ticker
"""

PRICE_DESCRIBE_SQL = f"WITH {BARS_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT ticker, '{c}' AS measure, count({c})::BIGINT AS count, avg({c}) AS mean, "
    f"stddev_samp({c}) AS std, min({c})::DOUBLE AS min, quantile_cont({c}::DOUBLE, 0.25) AS q25, "
    f"quantile_cont({c}::DOUBLE, 0.5) AS q50, quantile_cont({c}::DOUBLE, 0.75) AS q75, "
    f"max({c})::DOUBLE AS max FROM bars GROUP BY ticker"
    for c in MEASURES)

#: Spark simple type names for the DuckDB types of the domain tables.
TYPE_NAMES_CASE = """CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
    WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'INTEGER' THEN 'int'
    ELSE lower(data_type) END"""

TABLE_NAMES = ["listing_snapshots", "neighbourhoods", "crime_monthly", "outbreak_daily", "price_bars",
               "landed_csv"]

TABLE_SHAPE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t})::BIGINT AS rows, "
    f"(SELECT count(*) FROM information_schema.columns WHERE table_name = '{t}')::BIGINT AS columns"
    for t in TABLE_NAMES)

SCHEMA_REPORT_SQL = f"""
SELECT table_name, ordinal_position::INTEGER AS position, column_name, {TYPE_NAMES_CASE} AS data_type
FROM information_schema.columns WHERE table_name IN ({", ".join(f"'{t}'" for t in TABLE_NAMES)})
"""

RETURN_CORR_SQL = f"""
WITH typed AS (SELECT DISTINCT ticker, trade_date, {_typed("adj_close", "DOUBLE")} AS price FROM price_bars),
known AS (SELECT *, lag(price) OVER (PARTITION BY ticker ORDER BY trade_date) AS before FROM typed WHERE price IS NOT NULL),
r AS (SELECT ticker, trade_date, price / before - 1 AS r FROM known WHERE price > 0 AND before > 0)
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS n,
       CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN corr(a.r, b.r) END AS corr
FROM r a JOIN r b ON a.trade_date = b.trade_date AND a.ticker < b.ticker
GROUP BY ALL HAVING count(*) >= 2
"""
