"""Reference SQL (DuckDB dialect) for the outbreak jobs of ``quarry.plans.outbreak``, used by tests."""

from __future__ import annotations

from quarry.plans.crime_sql import round_even
from quarry.plans.listings_sql import histogram_sql
from quarry.plans.outbreak import NUMERIC_COLUMNS

#: The table's columns in their order.
PUBLISHED_COLUMNS = ["iso_code", "continent", "location", "date", "total_cases", "new_cases", "total_deaths",
                             "new_deaths", "new_tests", "population", "reported_at"]

#: Rows with an exact ISO date, one per (iso_code, date): the latest revision.
PANEL_CTE = """valid AS (
    SELECT * REPLACE (CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS date) FROM outbreak_daily
    WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND strftime(try_strptime(date, '%Y-%m-%d'), '%Y-%m-%d') = date
),
panel AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY iso_code, date ORDER BY reported_at DESC) = 1
)"""

LATEST_CTE = PANEL_CTE + """,
latest AS (SELECT * FROM panel WHERE date = (SELECT max(date) FROM panel))"""

DAILY_LOAD_SQL = f"""
WITH {PANEL_CTE},
rev AS (SELECT iso_code, date, (count(DISTINCT reported_at) - 1)::BIGINT AS revisions
        FROM valid GROUP BY iso_code, date)
SELECT p.iso_code, p.continent, p.location, p.date, p.total_cases, p.new_cases, p.total_deaths,
       p.new_deaths, p.new_tests, p.population, p.reported_at, rev.revisions
FROM panel p JOIN rev USING (iso_code, date)
"""

LATEST_TOP_K_SQL = f"""
WITH {LATEST_CTE}
SELECT row_number() OVER (ORDER BY total_cases DESC NULLS LAST, iso_code)::INTEGER AS rank,
       iso_code, location, total_cases, total_deaths
FROM latest WHERE NOT starts_with(iso_code, 'AGG_') QUALIFY rank <= 5
"""

DEATHS_RANKED_SLICE_SQL = f"""
WITH {LATEST_CTE}
SELECT row_number() OVER (ORDER BY total_deaths DESC NULLS LAST, iso_code)::INTEGER AS position,
       iso_code, location, total_deaths
FROM latest QUALIFY position BETWEEN 2 AND 6
"""

WORLD_ROW_SQL = f"""
WITH {LATEST_CTE}
SELECT iso_code, location, total_cases, new_cases FROM latest WHERE location = 'World'
"""

CASE_FATALITY_SNAPSHOT_SQL = f"""
WITH {LATEST_CTE}
SELECT iso_code, location, total_cases, total_deaths,
       CASE WHEN total_cases <> 0 THEN 100 * total_deaths / total_cases END AS fatality_pct
FROM latest WHERE NOT starts_with(iso_code, 'AGG_')
"""

CONTINENT_TOP_K_SQL = f"""
WITH {LATEST_CTE}
SELECT continent,
       row_number() OVER (PARTITION BY continent ORDER BY total_deaths DESC NULLS LAST, iso_code)::INTEGER
           AS rank,
       iso_code, location, total_deaths
FROM latest WHERE continent IS NOT NULL QUALIFY rank <= 3
"""

CLEAN_NEGATIVE_DEATHS_SQL = f"""
WITH {PANEL_CTE}
SELECT iso_code, date, location, new_cases, new_deaths, total_cases, total_deaths
FROM panel WHERE new_deaths IS NULL OR new_deaths >= 0
"""

CLEANING_AUDIT_SQL = f"""
WITH {PANEL_CTE}
SELECT count(*)::BIGINT AS rows_before, count(*) FILTER (WHERE new_deaths < 0)::BIGINT AS rows_removed,
       (count(*) - count(*) FILTER (WHERE new_deaths < 0))::BIGINT AS rows_after,
       count(*) FILTER (WHERE new_deaths IS NULL)::BIGINT AS null_kept
FROM panel
"""

ONSET_REPORT_SQL = f"""
WITH {PANEL_CTE}
SELECT iso_code, arg_max(location, date) AS location,
       min(date) FILTER (WHERE new_cases > 0) AS first_case_date,
       min(date) FILTER (WHERE new_deaths > 0) AS first_death_date,
       date_diff('day', min(date) FILTER (WHERE new_cases > 0),
                 min(date) FILTER (WHERE new_deaths > 0))::BIGINT AS lag_days
FROM panel GROUP BY iso_code
"""

SMALLEST_NONZERO_DEATHS_SQL = f"""
WITH {PANEL_CTE}
SELECT iso_code, date, new_deaths FROM panel
WHERE new_deaths IS DISTINCT FROM 0
QUALIFY row_number() OVER (PARTITION BY iso_code ORDER BY new_deaths ASC NULLS LAST, date) = 1
"""

SMALLEST_NONZERO_CASES_SQL = f"""
WITH {PANEL_CTE}
SELECT iso_code, date, new_cases FROM panel
WHERE new_cases IS DISTINCT FROM 0
QUALIFY row_number() OVER (PARTITION BY iso_code ORDER BY new_cases ASC NULLS LAST, date) = 1
"""

SMOOTHED_INCIDENCE_SQL = f"""
WITH {PANEL_CTE},
means AS (
    SELECT iso_code, date, population, avg(new_cases) OVER week AS cases_7d, avg(new_deaths) OVER week AS deaths_7d
    FROM panel WINDOW week AS (PARTITION BY iso_code ORDER BY date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
)
SELECT iso_code, date, cases_7d, deaths_7d,
       CASE WHEN population > 0 THEN cases_7d * 1000000 / population END AS cases_per_million,
       CASE WHEN population > 0 THEN deaths_7d * 1000000 / population END AS deaths_per_million
FROM means
"""

DESCRIBE_SQL = f"WITH {PANEL_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c})::BIGINT AS count, " + ", ".join(
        f"{round_even(expr, 1)} AS {name}" for name, expr in {
            "mean": f"avg({c})", "std": f"stddev_samp({c})", "min": f"min({c})", "q25": f"quantile_cont({c}, 0.25)",
            "q50": f"quantile_cont({c}, 0.5)", "q75": f"quantile_cont({c}, 0.75)", "max": f"max({c})"}.items())
    + " FROM panel" for c in NUMERIC_COLUMNS)

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {i + 1}::INTEGER AS position, count(*) FILTER ({c} IS NULL)::BIGINT AS null_count, "
    f"100.0 * count(*) FILTER ({c} IS NULL) / count(*) AS null_pct FROM outbreak_daily"
    for i, c in enumerate(PUBLISHED_COLUMNS))

NEW_DEATHS_QUANTILES_SQL = f"""
WITH {PANEL_CTE}
SELECT 0.25 AS p, quantile_cont(new_deaths, 0.25) AS value FROM panel
UNION ALL SELECT 0.5, quantile_cont(new_deaths, 0.5) FROM panel
UNION ALL SELECT 0.75, quantile_cont(new_deaths, 0.75) FROM panel
"""

NEW_DEATHS_FENCES_SQL = f"""
WITH {PANEL_CTE},
q AS (SELECT quantile_cont(new_deaths, 0.25) AS q1, quantile_cont(new_deaths, 0.75) AS q3 FROM panel)
SELECT q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q
"""

NEW_DEATHS_BOX_STATS_SQL = f"""
WITH {PANEL_CTE},
stages AS (SELECT 'before' AS stage, new_deaths AS x FROM panel
           UNION ALL SELECT 'after', new_deaths FROM panel WHERE new_deaths IS NULL OR new_deaths >= 0),
q AS (SELECT stage, count(x)::BIGINT AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM stages GROUP BY stage),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.stage, f.n, f.q1, f.median, f.q3,
       least(f.q1, min(s.x) FILTER (WHERE s.x >= f.lo)) AS lower_whisker,
       greatest(f.q3, max(s.x) FILTER (WHERE s.x <= f.hi)) AS upper_whisker,
       count(*) FILTER (WHERE s.x < f.lo OR s.x > f.hi)::BIGINT AS outlier_count
FROM f JOIN stages s USING (stage)
GROUP BY f.stage, f.n, f.q1, f.median, f.q3
"""

NEW_DEATHS_OUTLIERS_SQL = f"""
WITH {PANEL_CTE},
q AS (SELECT quantile_cont(new_deaths, 0.25) AS q1, quantile_cont(new_deaths, 0.75) AS q3 FROM panel)
SELECT iso_code, date, new_deaths FROM panel, q
WHERE new_deaths < q1 - 1.5 * (q3 - q1) OR new_deaths > q3 + 1.5 * (q3 - q1)
"""

NEW_DEATHS_HISTOGRAM_SQL = f"WITH {PANEL_CTE} SELECT * FROM {histogram_sql('panel', 'new_deaths', 10)}"

CLEANED_DEATHS_HISTOGRAM_SQL = f"""
WITH {PANEL_CTE}, kept AS (SELECT * FROM panel WHERE new_deaths >= 0)
SELECT * FROM {histogram_sql('kept', 'new_deaths', 10)}
"""

ORDINAL_SERIES_SQL = f"""
WITH {PANEL_CTE}
SELECT iso_code, (row_number() OVER (PARTITION BY iso_code ORDER BY date) - 1)::BIGINT AS step,
       date, total_deaths FROM panel
"""

LOG_SERIES_SQL = f"""
WITH {PANEL_CTE}
SELECT iso_code, (row_number() OVER (PARTITION BY iso_code ORDER BY date) - 1)::BIGINT AS step,
       total_cases, total_deaths,
       CASE WHEN total_cases > 0 THEN log10(total_cases) END AS log_cases,
       CASE WHEN total_deaths > 0 THEN log10(total_deaths) END AS log_deaths
FROM panel
"""

ALIGNED_SERIES_SQL = f"""
WITH {PANEL_CTE},
s AS (SELECT iso_code, (row_number() OVER (PARTITION BY iso_code ORDER BY date) - 1)::BIGINT AS step,
             new_cases, total_deaths FROM panel)
SELECT iso_code, step, 'new_cases' AS series, new_cases AS value FROM s
UNION ALL SELECT iso_code, step, 'total_deaths', total_deaths FROM s
"""

LOCATION_FENCES_SQL = f"""
WITH {PANEL_CTE},
q AS (SELECT iso_code, count(new_cases)::BIGINT AS n, quantile_cont(new_cases, 0.25) AS q1,
             quantile_cont(new_cases, 0.75) AS q3 FROM panel GROUP BY iso_code),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q)
SELECT f.iso_code, f.n, f.q1, f.q3, f.lower, f.upper,
       count(*) FILTER (WHERE p.new_cases < f.lower OR p.new_cases > f.upper)::BIGINT AS outlier_count
FROM f JOIN panel p USING (iso_code)
GROUP BY f.iso_code, f.n, f.q1, f.q3, f.lower, f.upper
"""

REVISION_AUDIT_SQL = """
WITH d AS (SELECT iso_code, date, reported_at, count(*) AS copies FROM
           (SELECT DISTINCT * FROM outbreak_daily) GROUP BY iso_code, date, reported_at),
raw AS (SELECT iso_code, date, count(*) AS rows, count(DISTINCT reported_at) AS revs,
               min(reported_at) AS first_at, max(reported_at) AS last_at
        FROM outbreak_daily GROUP BY iso_code, date),
dist AS (SELECT iso_code, date, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM outbreak_daily)
         GROUP BY iso_code, date)
SELECT raw.iso_code, sum(raw.rows)::BIGINT AS rows, (sum(raw.rows) - sum(dist.distinct_rows))::BIGINT
           AS exact_repeats,
       count(*) FILTER (WHERE raw.revs > 1)::BIGINT AS revised_days,
       max(floor(epoch_us(raw.last_at - raw.first_at) / 86400000000.0)) FILTER (WHERE raw.revs > 1)::BIGINT
           AS max_delay_days
FROM raw JOIN dist ON raw.iso_code = dist.iso_code AND raw.date IS NOT DISTINCT FROM dist.date
GROUP BY raw.iso_code
"""

GROWTH_RATE_SQL = f"""
WITH {PANEL_CTE},
det AS (SELECT * FROM panel WHERE NOT starts_with(iso_code, 'AGG_')),
last AS (SELECT iso_code, max(date) AS last_date FROM det GROUP BY iso_code),
w AS (SELECT d.iso_code, l.last_date, epoch(d.date) / 86400 AS day, log10(d.total_cases) AS y
      FROM det d JOIN last l USING (iso_code)
      WHERE d.date >= l.last_date - INTERVAL 13 DAY AND d.total_cases > 0),
fit AS (SELECT iso_code, count(*) AS points, count(DISTINCT day) AS days, regr_slope(y, day) AS slope
        FROM w GROUP BY iso_code)
SELECT l.iso_code, l.last_date, coalesce(fit.points, 0)::BIGINT AS points,
       CASE WHEN fit.days >= 2 THEN fit.slope END AS slope,
       CASE WHEN fit.days >= 2 AND fit.slope > 0 THEN log10(2) / fit.slope END AS doubling_days
FROM last l LEFT JOIN fit USING (iso_code)
"""

STREAM_UPSERT_SQL = f"""
WITH {PANEL_CTE}
SELECT iso_code, date, new_cases, new_deaths, total_cases, total_deaths, reported_at FROM panel
"""

STREAM_DAILY_TOTALS_SQL = f"""
WITH {PANEL_CTE}
SELECT date, count(*)::BIGINT AS locations, sum(new_cases) AS new_cases
FROM panel WHERE NOT starts_with(iso_code, 'AGG_') GROUP BY date
"""

WEEKLY_ROLLUP_SQL = f"""
WITH {PANEL_CTE}
SELECT iso_code, CAST(date_trunc('week', date) AS DATE) AS week_start, count(*)::BIGINT AS days,
       sum(new_cases) AS new_cases, sum(new_deaths) AS new_deaths
FROM panel GROUP BY iso_code, date_trunc('week', date)
"""

CONTINENT_WEEKLY_TOTALS_SQL = f"""
WITH {PANEL_CTE},
detail AS (SELECT continent, CAST(date_trunc('week', date) AS DATE) AS week_start,
                  sum(new_cases) AS detail_new_cases, count(DISTINCT iso_code)::BIGINT AS locations
           FROM panel WHERE NOT starts_with(iso_code, 'AGG_') AND continent IS NOT NULL
           GROUP BY 1, 2),
totals AS (SELECT location AS continent, CAST(date_trunc('week', date) AS DATE) AS week_start,
                  sum(new_cases) AS published_new_cases
           FROM panel WHERE starts_with(iso_code, 'AGG_') GROUP BY 1, 2)
SELECT d.continent, d.week_start, d.locations, d.detail_new_cases, t.published_new_cases,
       t.published_new_cases - d.detail_new_cases AS drift
FROM detail d LEFT JOIN totals t USING (continent, week_start)
"""

TOTAL_AUDIT_SQL = f"""
WITH {PANEL_CTE},
long AS (SELECT iso_code, date, 'cases' AS measure, total_cases AS total, new_cases AS new FROM panel
         UNION ALL SELECT iso_code, date, 'deaths', total_deaths, new_deaths FROM panel)
SELECT b.iso_code, b.date, b.measure, b.total AS published, a.total + b.new AS expected,
       b.total - (a.total + b.new) AS gap
FROM long a JOIN long b ON a.iso_code = b.iso_code AND a.measure = b.measure AND b.date = a.date + 1
WHERE abs(b.total - (a.total + b.new)) > 0.5
"""

CASE_DEATH_LAG_SQL = f"""
WITH {PANEL_CTE},
lags AS (SELECT a.iso_code, (b.date - a.date)::INTEGER AS lag_days, count(*) AS pairs,
                CASE WHEN min(a.new_cases) < max(a.new_cases) AND min(b.new_deaths) < max(b.new_deaths)
                     THEN round(corr(a.new_cases, b.new_deaths), 6) END AS corr
         FROM panel a JOIN panel b ON a.iso_code = b.iso_code AND b.date BETWEEN a.date AND a.date + 42
         WHERE a.new_cases IS NOT NULL AND b.new_deaths IS NOT NULL
         GROUP BY ALL HAVING count(*) >= 30),
best AS (SELECT * FROM lags WHERE corr IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY iso_code ORDER BY corr DESC, lag_days) = 1)
SELECT iso_code, lag_days, corr, pairs FROM (SELECT DISTINCT iso_code FROM panel) LEFT JOIN best USING (iso_code)
"""

UNUSUAL_DAYS_SQL = f"""
WITH {PANEL_CTE},
v AS (SELECT iso_code, date, measure, value FROM panel UNPIVOT (value FOR measure IN (new_cases, new_deaths))),
pairs AS (SELECT a.*, b.value AS other FROM v a JOIN v b ON a.iso_code = b.iso_code AND a.measure = b.measure
          AND abs(a.date - b.date) IN (7, 14, 21)),
e AS (SELECT iso_code, date, measure, value, median(other) AS expected, list(other) AS others FROM pairs
      GROUP BY ALL HAVING count(*) >= 4),
s AS (SELECT * EXCLUDE others, list_aggregate(list_transform(others, lambda x: abs(x - expected)), 'median') AS spread FROM e)
SELECT iso_code, date, measure, value, expected, spread FROM s
WHERE abs(value - expected) > 5 * greatest(1, spread, sqrt(greatest(expected, 0)))
"""

CHART_SERIES_SQL = f"""
WITH {PANEL_CTE},
v AS (SELECT iso_code, date, series, value FROM panel
      UNPIVOT (value FOR series IN (total_cases, new_cases, total_deaths, new_deaths))),
s AS (SELECT *, 100 * (date - min(date) OVER w) // (max(date) OVER w - min(date) OVER w + 1) AS slot FROM v
      WINDOW w AS (PARTITION BY iso_code, series))
SELECT iso_code, series, date, value FROM s
QUALIFY row_number() OVER (PARTITION BY iso_code, series, slot ORDER BY date) = 1
     OR row_number() OVER (PARTITION BY iso_code, series, slot ORDER BY date DESC) = 1
     OR row_number() OVER (PARTITION BY iso_code, series, slot ORDER BY value, date) = 1
     OR row_number() OVER (PARTITION BY iso_code, series, slot ORDER BY value DESC, date) = 1
"""

BULLETIN_HISTORY_SQL = f"""
WITH {PANEL_CTE},
days AS (SELECT DISTINCT CAST(reported_at AS DATE) AS bulletin_date FROM valid),
known AS (
    SELECT bulletin_date, v.* FROM days JOIN valid v ON CAST(v.reported_at AS DATE) <= bulletin_date
    QUALIFY v.date = max(v.date) OVER (PARTITION BY bulletin_date)
),
newest AS (
    SELECT * FROM known WHERE NOT starts_with(iso_code, 'AGG_')
    QUALIFY row_number() OVER (PARTITION BY bulletin_date, iso_code ORDER BY reported_at DESC) = 1
)
SELECT k.bulletin_date, k.date AS data_date,
       row_number() OVER (PARTITION BY k.bulletin_date ORDER BY k.total_cases DESC NULLS LAST, k.iso_code)::INTEGER AS rank,
       k.iso_code, k.location, k.total_cases, p.total_cases AS revised_total_cases
FROM newest k LEFT JOIN panel p ON p.iso_code = k.iso_code AND p.date = k.date QUALIFY rank <= 5
"""
