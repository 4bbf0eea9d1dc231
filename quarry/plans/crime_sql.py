"""Reference SQL (DuckDB dialect) for the crime jobs of ``quarry.plans.crime``, used by tests."""

from __future__ import annotations

from quarry.plans.crime import CORR_COLUMNS, MEASURES
from quarry.plans.listings_sql import histogram_sql

#: One row per (cisp, vano, mes): final over provisional.
MONTHLY_VIEW_CTE = """monthly AS (
    SELECT * FROM crime_monthly
    QUALIFY row_number() OVER (PARTITION BY cisp, vano, mes ORDER BY fase DESC) = 1
)"""

#: The state-wide series: the monthly view summed over areas.
STATE_SERIES_CTE = MONTHLY_VIEW_CTE + """,
state AS (
    SELECT vano, mes, count(*)::BIGINT AS areas, """ + ", ".join(
    f"sum({m})::BIGINT AS {m}" for m in MEASURES) + """
    FROM monthly GROUP BY vano, mes
)"""


def round_even(expr: str, digits: int) -> str:
    return f"CAST(round_even(CAST({expr} AS DECIMAL(38, 12)), {digits}) AS DOUBLE)"


MONTHLY_LOAD_SQL = f"WITH {MONTHLY_VIEW_CTE} SELECT * FROM monthly"

STATE_MONTHLY_SQL = f"WITH {STATE_SERIES_CTE} SELECT * FROM state"

HOMICIDE_SHARE_OF_YEAR_SQL = f"""
WITH {STATE_SERIES_CTE},
y AS (SELECT vano, coalesce(sum(hom_doloso), 0)::BIGINT AS year_total FROM state GROUP BY vano)
SELECT s.vano, s.mes, s.hom_doloso, y.year_total,
       CASE WHEN y.year_total <> 0 THEN {round_even('100.0 * s.hom_doloso / y.year_total', 2)} END
           AS share_pct
FROM state s JOIN y USING (vano)
"""

HOMICIDE_EXTREMES_SQL = f"""
WITH shares AS ({HOMICIDE_SHARE_OF_YEAR_SQL}),
ext AS (SELECT min(hom_doloso) AS lo, max(hom_doloso) AS hi FROM shares)
SELECT 'min' AS which, vano, mes, hom_doloso, year_total, share_pct FROM shares, ext WHERE hom_doloso = lo
UNION ALL
SELECT 'max' AS which, vano, mes, hom_doloso, year_total, share_pct FROM shares, ext WHERE hom_doloso = hi
"""

YEAR_SUM_SQL = f"""
WITH {STATE_SERIES_CTE},
per AS (SELECT vano, count(*) AS months, coalesce(sum(hom_doloso), 0) AS total FROM state GROUP BY vano),
years AS (SELECT range AS vano FROM range((SELECT min(vano) FROM per), (SELECT max(vano) FROM per) + 1))
SELECT years.vano::BIGINT AS vano, coalesce(per.months, 0)::BIGINT AS months,
       coalesce(per.total, 0)::BIGINT AS hom_doloso_total
FROM years LEFT JOIN per USING (vano)
"""

VEHICLE_RECOVERY_RATE_SQL = f"""
WITH {STATE_SERIES_CTE},
m AS (SELECT {round_even('avg(recuperacao_veiculos)', 3)} AS mean_recovered,
             {round_even('avg(roubo_veiculo)', 3)} AS mean_robbed,
             {round_even('avg(furto_veiculos)', 3)} AS mean_stolen FROM state)
SELECT mean_recovered, mean_robbed, mean_stolen,
       CASE WHEN mean_robbed + mean_stolen <> 0
            THEN {round_even('mean_recovered / (mean_robbed + mean_stolen) * 100', 2)} END AS rate_pct
FROM m
"""

SEASONAL_PROFILE_SQL = f"""
WITH {STATE_SERIES_CTE}
SELECT mes, count(*)::BIGINT AS years, avg(hom_doloso) AS mean_hom_doloso,
       avg(roubo_veiculo) AS mean_roubo_veiculo, avg(roubo_em_coletivo) AS mean_roubo_em_coletivo
FROM state GROUP BY mes
"""

CORR_MATRIX_SQL = f"WITH {STATE_SERIES_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{x}' AS col_x, '{y}' AS col_y, "
    f"CASE WHEN count(*) FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL) >= 2 "
    f"AND NOT isnan(corr({x}, {y})) THEN corr({x}, {y}) END AS corr, "
    f"count(*) FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL)::BIGINT AS n FROM state"
    for x in CORR_COLUMNS for y in CORR_COLUMNS)

HOMICIDE_HISTOGRAM_SQL = f"WITH {STATE_SERIES_CTE} SELECT * FROM {histogram_sql('state', 'hom_doloso', 10)}"

MONTH_LOOKUP_SQL = f"""
WITH {STATE_SERIES_CTE},
top AS (SELECT vano, mes FROM state ORDER BY hom_doloso DESC NULLS LAST, vano DESC, mes DESC LIMIT 1)
SELECT s.vano, s.mes, s.hom_doloso, s.hom_culposo, s.hom_por_interv_policial
FROM state s JOIN top USING (vano, mes)
"""

MEASURE_RANGE_SQL = f"WITH {MONTHLY_VIEW_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT cisp, '{m}' AS measure, count({m})::BIGINT AS months, min({m}) AS min_value, "
    f"max({m}) AS max_value FROM monthly GROUP BY cisp"
    for m in MEASURES)

AREA_EXTREMES_SQL = f"""
WITH {MONTHLY_VIEW_CTE},
ext AS (SELECT cisp, min(hom_doloso) AS lo, max(hom_doloso) AS hi FROM monthly GROUP BY cisp)
SELECT m.cisp, 'min' AS which, m.vano, m.mes, m.hom_doloso FROM monthly m JOIN ext USING (cisp) WHERE m.hom_doloso = lo
UNION ALL
SELECT m.cisp, 'max' AS which, m.vano, m.mes, m.hom_doloso FROM monthly m JOIN ext USING (cisp) WHERE m.hom_doloso = hi
"""

AREA_SERIES_SQL = f"""
WITH {MONTHLY_VIEW_CTE}
SELECT cisp, (row_number() OVER (PARTITION BY cisp ORDER BY vano, mes) - 1)::BIGINT AS step,
       vano, mes, hom_doloso, roubo_em_coletivo
FROM monthly
"""

ALL_COLUMNS = ["cisp", "munic", "vano", "mes", *MEASURES, "fase"]

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {i + 1}::INTEGER AS position, "
    f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS null_count, "
    f"100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) AS null_pct FROM crime_monthly"
    for i, c in enumerate(ALL_COLUMNS))

NULL_CENSUS_SQL = f"""
WITH p AS ({NULL_PROFILE_SQL})
SELECT count(*)::BIGINT AS columns_total, count(*) FILTER (WHERE null_count > 0)::BIGINT AS columns_with_nulls,
       count(*) FILTER (WHERE null_count = 0)::BIGINT AS columns_complete FROM p
"""

DESCRIBE_SQL = f"WITH {MONTHLY_VIEW_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c})::BIGINT AS count, "
    f"{round_even(f'avg({c})', 1)} AS mean, {round_even(f'stddev_samp({c})', 1)} AS std, "
    f"{round_even(f'min({c})', 1)} AS min, "
    f"{round_even(f'quantile_cont({c}::DOUBLE, 0.25)', 1)} AS q25, "
    f"{round_even(f'quantile_cont({c}::DOUBLE, 0.5)', 1)} AS q50, "
    f"{round_even(f'quantile_cont({c}::DOUBLE, 0.75)', 1)} AS q75, "
    f"{round_even(f'max({c})', 1)} AS max FROM monthly"
    for c in ["cisp", "vano", "mes", *MEASURES, "fase"])

ROLLING_YEAR_SQL = f"""
WITH {MONTHLY_VIEW_CTE},
v AS (""" + " UNION ALL ".join(
    f"SELECT cisp, vano, mes, vano * 12 + mes AS m, '{c}' AS measure, {c} AS x FROM monthly WHERE {c} IS NOT NULL"
    for c in MEASURES) + """),
t AS (SELECT cisp, measure, vano, mes, m, sum(x) OVER w AS total, count(x) OVER w AS n FROM v
      WINDOW w AS (PARTITION BY cisp, measure ORDER BY m RANGE BETWEEN 11 PRECEDING AND CURRENT ROW)),
full_years AS (SELECT * FROM t WHERE n = 12)
SELECT a.cisp, a.measure, a.vano, a.mes, a.total::BIGINT AS total_12m, b.total::BIGINT AS previous_12m,
       100.0 * (a.total - b.total) / nullif(b.total, 0) AS change_pct
FROM full_years a LEFT JOIN full_years b ON a.cisp = b.cisp AND a.measure = b.measure AND b.m = a.m - 12
"""

PROVISIONAL_REVISION_DIFF_SQL = """
WITH d AS (SELECT DISTINCT * FROM crime_monthly),
k AS (SELECT cisp, vano, mes, max(hom_doloso) FILTER (WHERE fase = 2) AS p,
             max(hom_doloso) FILTER (WHERE fase = 3) AS f,
             count(*) FILTER (WHERE fase = 2) AS np, count(*) FILTER (WHERE fase = 3) AS nf
      FROM d GROUP BY cisp, vano, mes)
SELECT cisp, vano, mes, p AS hom_doloso_provisional, f AS hom_doloso_final, f - p AS delta
FROM k WHERE np > 0 AND nf > 0
"""

STREAM_MONTHLY_LOAD_SQL = f"WITH {MONTHLY_VIEW_CTE} SELECT cisp, vano, mes, hom_doloso, fase FROM monthly"

AREA_SHARE_OF_STATE_SQL = f"""
WITH {MONTHLY_VIEW_CTE},
tot AS (SELECT vano, mes, coalesce(sum(hom_doloso), 0)::BIGINT AS state_total FROM monthly GROUP BY vano, mes)
SELECT m.cisp, m.vano, m.mes, m.hom_doloso, t.state_total,
       CASE WHEN t.state_total <> 0 THEN {round_even('100.0 * m.hom_doloso / t.state_total', 2)} END
           AS share_pct
FROM monthly m JOIN tot t USING (vano, mes)
"""

MUNICIPALITY_MONTHLY_SQL = f"""
WITH {MONTHLY_VIEW_CTE}
SELECT munic, vano, mes, count(*)::BIGINT AS areas, """ + ", ".join(
    f"sum({m})::BIGINT AS {m}" for m in MEASURES) + """
FROM monthly GROUP BY munic, vano, mes
"""

SIMILAR_AREAS_SQL = f"""
WITH {MONTHLY_VIEW_CTE},
recent AS (SELECT * FROM monthly WHERE vano * 12 + mes > (SELECT max(vano * 12 + mes) FROM monthly) - 12),
levels AS (""" + " UNION ALL ".join(
    f"SELECT cisp, '{m}' AS measure, ln(1 + avg({m})) AS level FROM recent GROUP BY cisp" for m in MEASURES) + """),
scores AS (
    SELECT cisp, measure, (level - avg(level) OVER w) / nullif(stddev_samp(level) OVER w, 0) AS score
    FROM levels WINDOW w AS (PARTITION BY measure)
)
SELECT a.cisp, row_number() OVER (PARTITION BY a.cisp ORDER BY sqrt(avg((a.score - b.score) ** 2)), b.cisp)::INTEGER AS rank,
       b.cisp AS similar_cisp, sqrt(avg((a.score - b.score) ** 2)) AS distance, count(*)::BIGINT AS measures
FROM scores a JOIN scores b ON a.measure = b.measure AND a.cisp <> b.cisp
WHERE a.score IS NOT NULL AND b.score IS NOT NULL
GROUP BY a.cisp, b.cisp QUALIFY rank <= 5
"""
