"""Listing jobs against their DuckDB reference SQL, on sf0.01 and on the odd tables."""

from __future__ import annotations

import os

import pytest

from compare import check_against_sql
from conftest import data_root
from quarry.plans import listing_places, listing_prices, listing_tables, listing_turnover, listings, streams
from quarry.plans import listings_sql as S

CASES = [
    (listing_turnover.room_type_bookings, S.ROOM_TYPE_BOOKINGS_SQL),
    (listing_turnover.relisted, S.RELISTED_SQL),
    (listings.expensive_neighbourhoods, S.EXPENSIVE_NEIGHBOURHOODS_SQL),
    (listings.borough_mean_price, S.BOROUGH_MEAN_PRICE_SQL),
    (listings.listings_null_profile, S.NULL_PROFILE_SQL),
    (listings.snapshot_null_trend, S.SNAPSHOT_NULL_TREND_SQL),
    (listings.listings_describe, S.DESCRIBE_SQL),
    (listings.listings_corr_matrix, S.CORR_MATRIX_SQL),
    (listings.listings_histograms, S.HISTOGRAMS_SQL),
    (listings.listings_geo_grid, S.GEO_GRID_SQL),
    (listings.listings_preview, S.PREVIEW_SQL),
    (listings.room_type_counts, S.ROOM_TYPE_COUNTS_SQL),
    (listings.room_type_shares, S.ROOM_TYPE_SHARES_SQL),
    (listings.room_type_by_borough_shares, S.ROOM_TYPE_BY_BOROUGH_SHARES_SQL),
    (listings.neighbourhood_listing_count, S.NEIGHBOURHOOD_LISTING_COUNT_SQL),
    (listings.column_means_of_snapshot, S.COLUMN_MEANS_SQL),
    (listings.sorted_by_review_rate, S.SORTED_BY_REVIEW_RATE_SQL),
    (listings.box_stats_by_borough, S.BOX_STATS_BY_BOROUGH_SQL),
    (listings.price_outliers_by_borough, S.PRICE_OUTLIERS_BY_BOROUGH_SQL),
    (listings.host_portfolio_sizes, S.HOST_PORTFOLIO_SIZES_SQL),
    (listings.host_count_check, S.HOST_COUNT_CHECK_SQL),
    (listings.validation_report, S.VALIDATION_REPORT_SQL),
    (listings.duplicate_audit, S.DUPLICATE_AUDIT_SQL),
    (listings.neighbourhood_price_trend, S.NEIGHBOURHOOD_PRICE_TREND_SQL),
    (listings.neighbourhood_listings, S.NEIGHBOURHOOD_LISTINGS_SQL),
    (listing_tables.snapshot_load, S.SNAPSHOT_LOAD_SQL),
    (listing_tables.current_upsert, S.CURRENT_UPSERT_SQL),
    (streams.listings_stream_counts, S.STREAM_SNAPSHOT_COUNTS_SQL),
    (listings.host_churn, S.HOST_CHURN_SQL),
    (listings.exact_price_percentiles, S.EXACT_PRICE_PERCENTILES_SQL),
    (listing_places.location_repair, S.LOCATION_REPAIR_SQL),
    (listing_places.nearby_price, S.NEARBY_PRICE_SQL),
    (listing_tables.offer_history, S.OFFER_HISTORY_SQL),
    (listing_prices.title_words, S.TITLE_WORDS_SQL),
    (listing_places.density_map, S.DENSITY_MAP_SQL),
    (listing_prices.neighbourhood_fair_ranking, S.NEIGHBOURHOOD_FAIR_RANKING_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_listing_job_matches_sql(spark, job, sql, folder_name):
    folder = os.path.join(data_root(), folder_name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {folder_name} tables")
    check_against_sql(job(spark, folder), sql, folder, rel=1e-7)
