"""Every query with a reference SQL statement matches it on two data sets."""

import pytest
from compare import assert_same_rows

from skyrate.plans import businesses, clean, friends, quality, reviews, staging, star, warehouse, weather

CASES = [
    ("load_staging", warehouse.load_staging, warehouse.LOAD_STAGING_SQL),
    ("build_warehouse", warehouse.build_warehouse, warehouse.BUILD_WAREHOUSE_SQL),
    ("export_feeds_csv", warehouse.export_feeds_csv, warehouse.EXPORT_FEEDS_CSV_SQL),
    ("friend_graph_components", friends.friend_graph_components, friends.FRIEND_GRAPH_COMPONENTS_SQL),
    ("reviewer_influence_rank", friends.reviewer_influence_rank, friends.REVIEWER_INFLUENCE_RANK_SQL),
    ("stg_business", staging.stg_business, staging.STG_BUSINESS_SQL),
    ("stg_business_attributes", staging.stg_business_attributes, staging.STG_BUSINESS_ATTRIBUTES_SQL),
    ("stg_business_hours", staging.stg_business_hours, staging.STG_BUSINESS_HOURS_SQL),
    ("stg_business_category", staging.stg_business_category, staging.STG_BUSINESS_CATEGORY_SQL),
    ("stg_checkin", staging.stg_checkin, staging.STG_CHECKIN_SQL),
    ("stg_checkin_details", staging.stg_checkin_details, staging.STG_CHECKIN_DETAILS_SQL),
    ("stg_review", staging.stg_review, staging.STG_REVIEW_SQL),
    ("stg_tip", staging.stg_tip, staging.STG_TIP_SQL),
    ("stg_user", staging.stg_user, staging.STG_USER_SQL),
    ("stg_user_friends", staging.stg_user_friends, staging.STG_USER_FRIENDS_SQL),
    ("stg_user_elite_years", staging.stg_user_elite_years, staging.STG_USER_ELITE_YEARS_SQL),
    ("stg_weather", staging.stg_weather, staging.STG_WEATHER_SQL),
    ("clean_business", clean.clean_business, clean.CLEAN_BUSINESS_SQL),
    ("clean_business_attributes", clean.clean_business_attributes, clean.CLEAN_BUSINESS_ATTRIBUTES_SQL),
    ("clean_business_hours", clean.clean_business_hours, clean.CLEAN_BUSINESS_HOURS_SQL),
    ("clean_business_category", clean.clean_business_category, clean.CLEAN_BUSINESS_CATEGORY_SQL),
    ("clean_checkin", clean.clean_checkin, clean.CLEAN_CHECKIN_SQL),
    ("clean_checkin_details", clean.clean_checkin_details, clean.CLEAN_CHECKIN_DETAILS_SQL),
    ("clean_review", clean.clean_review, clean.CLEAN_REVIEW_SQL),
    ("clean_tip", clean.clean_tip, clean.CLEAN_TIP_SQL),
    ("clean_user", clean.clean_user, clean.CLEAN_USER_SQL),
    ("clean_user_friends", clean.clean_user_friends, clean.CLEAN_USER_FRIENDS_SQL),
    ("clean_user_elite_years", clean.clean_user_elite_years, clean.CLEAN_USER_ELITE_YEARS_SQL),
    ("clean_weather", clean.clean_weather, clean.CLEAN_WEATHER_SQL),
    ("dim_business", star.dim_business, star.DIM_BUSINESS_SQL),
    ("dim_users", star.dim_users, star.DIM_USERS_SQL),
    ("dim_weather", star.dim_weather, star.DIM_WEATHER_SQL),
    ("fact_reviews", star.fact_reviews, star.FACT_REVIEWS_SQL),
    ("weather_effect_on_reviews", weather.weather_effect_on_reviews, weather.WEATHER_EFFECT_ON_REVIEWS_SQL),
    ("weather_effect_by_city", weather.weather_effect_by_city, weather.WEATHER_EFFECT_BY_CITY_SQL),
    ("station_weather_effect_by_distance", weather.station_weather_effect_by_distance, weather.STATION_WEATHER_EFFECT_BY_DISTANCE_SQL),
    ("rain_snow_effect_on_reviews", weather.rain_snow_effect_on_reviews, weather.RAIN_SNOW_EFFECT_ON_REVIEWS_SQL),
    ("weather_effect_by_category", weather.weather_effect_by_category, weather.WEATHER_EFFECT_BY_CATEGORY_SQL),
    ("weather_review_volume", weather.weather_review_volume, weather.WEATHER_REVIEW_VOLUME_SQL),
    ("weather_checkin_volume", weather.weather_checkin_volume, weather.WEATHER_CHECKIN_VOLUME_SQL),
    ("weather_effect_current_reviews", weather.weather_effect_current_reviews, weather.WEATHER_EFFECT_CURRENT_REVIEWS_SQL),
    ("weather_effect_normalised_cities", weather.weather_effect_normalised_cities, weather.WEATHER_EFFECT_NORMALISED_CITIES_SQL),
    ("review_weather_enriched", weather.review_weather_enriched, weather.REVIEW_WEATHER_ENRICHED_SQL),
    ("temperature_band_ratings", weather.temperature_band_ratings, weather.TEMPERATURE_BAND_RATINGS_SQL),
    ("reviews_without_weather", weather.reviews_without_weather, weather.REVIEWS_WITHOUT_WEATHER_SQL),
    ("city_station_match_report", weather.city_station_match_report, weather.CITY_STATION_MATCH_REPORT_SQL),
    ("city_daily_weather", weather.city_daily_weather, weather.CITY_DAILY_WEATHER_SQL),
    ("weather_flag_monthly_frequency", weather.weather_flag_monthly_frequency, weather.WEATHER_FLAG_MONTHLY_FREQUENCY_SQL),
    ("station_coverage_gaps", weather.station_coverage_gaps, weather.STATION_COVERAGE_GAPS_SQL),
    ("station_city_catalog", weather.station_city_catalog, weather.STATION_CITY_CATALOG_SQL),
    ("nearest_station_per_business", weather.nearest_station_per_business, weather.NEAREST_STATION_PER_BUSINESS_SQL),
    ("dedupe_reviews_latest", reviews.dedupe_reviews_latest, reviews.DEDUPE_REVIEWS_LATEST_SQL),
    ("exact_duplicate_reviews", reviews.exact_duplicate_reviews, reviews.EXACT_DUPLICATE_REVIEWS_SQL),
    ("business_review_summary", reviews.business_review_summary, reviews.BUSINESS_REVIEW_SUMMARY_SQL),
    ("business_star_histogram", reviews.business_star_histogram, reviews.BUSINESS_STAR_HISTOGRAM_SQL),
    ("business_rolling_30_day_rating", reviews.business_rolling_30_day_rating, reviews.BUSINESS_ROLLING_30_DAY_RATING_SQL),
    ("user_review_gaps", reviews.user_review_gaps, reviews.USER_REVIEW_GAPS_SQL),
    ("review_word_counts_by_stars", reviews.review_word_counts_by_stars, reviews.REVIEW_WORD_COUNTS_BY_STARS_SQL),
    ("city_monthly_rating_trend", reviews.city_monthly_rating_trend, reviews.CITY_MONTHLY_RATING_TREND_SQL),
    ("top_businesses_per_city", reviews.top_businesses_per_city, reviews.TOP_BUSINESSES_PER_CITY_SQL),
    ("business_stars_reconciliation", reviews.business_stars_reconciliation, reviews.BUSINESS_STARS_RECONCILIATION_SQL),
    ("user_review_count_reconciliation", reviews.user_review_count_reconciliation, reviews.USER_REVIEW_COUNT_RECONCILIATION_SQL),
    ("reviewer_activity_summary", reviews.reviewer_activity_summary, reviews.REVIEWER_ACTIVITY_SUMMARY_SQL),
    ("user_cohort_activity", reviews.user_cohort_activity, reviews.USER_COHORT_ACTIVITY_SQL),
    ("business_city_variants", businesses.business_city_variants, businesses.BUSINESS_CITY_VARIANTS_SQL),
    ("business_first_activity", businesses.business_first_activity, businesses.BUSINESS_FIRST_ACTIVITY_SQL),
    ("category_summary", businesses.category_summary, businesses.CATEGORY_SUMMARY_SQL),
    ("category_review_ratings", businesses.category_review_ratings, businesses.CATEGORY_REVIEW_RATINGS_SQL),
    ("business_attributes_wide", businesses.business_attributes_wide, businesses.BUSINESS_ATTRIBUTES_WIDE_SQL),
    ("attribute_value_catalog", businesses.attribute_value_catalog, businesses.ATTRIBUTE_VALUE_CATALOG_SQL),
    ("business_parking_options", businesses.business_parking_options, businesses.BUSINESS_PARKING_OPTIONS_SQL),
    ("business_weekly_open_minutes", businesses.business_weekly_open_minutes, businesses.BUSINESS_WEEKLY_OPEN_MINUTES_SQL),
    ("businesses_open_at", businesses.businesses_open_at, businesses.BUSINESSES_OPEN_AT_SQL),
    ("checkin_hour_of_week_profile", businesses.checkin_hour_of_week_profile, businesses.CHECKIN_HOUR_OF_WEEK_PROFILE_SQL),
    ("tip_activity_by_business", businesses.tip_activity_by_business, businesses.TIP_ACTIVITY_BY_BUSINESS_SQL),
    ("elite_year_counts", businesses.elite_year_counts, businesses.ELITE_YEAR_COUNTS_SQL),
    ("friend_degrees", friends.friend_degrees, friends.FRIEND_DEGREES_SQL),
    ("mutual_friend_pairs", friends.mutual_friend_pairs, friends.MUTUAL_FRIEND_PAIRS_SQL),
    ("friend_triangle_counts", friends.friend_triangle_counts, friends.FRIEND_TRIANGLE_COUNTS_SQL),
    ("quarantine_bad_reviews", quality.quarantine_bad_reviews, quality.QUARANTINE_BAD_REVIEWS_SQL),
    ("validate_raw_inputs", quality.validate_raw_inputs, quality.VALIDATE_RAW_INPUTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_sf001(spark, sf001, name, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_odd(spark, odd, name, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)
