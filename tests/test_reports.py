"""Every report with reference SQL matches it in DuckDB over the same tables (sf0.01 and the odd tables)."""

from __future__ import annotations

import pytest

from expected_sql import assert_same_rows
from tidewater.plans import attention, covid, customers, mentions, retail, schedule, streams, tracks, tweets

CASES = [
    (covid.covid_load, covid.COVID_TYPED_SQL),
    (covid.covid_load_quarantine, covid.COVID_LOAD_QUARANTINE_SQL),
    (covid.covid_statistics_job, covid.COVID_PEAK_NEW_CASES_SQL),
    (covid.covid_average_new_cases, covid.COVID_AVERAGE_NEW_CASES_SQL),
    (covid.covid_preview, covid.COVID_PREVIEW_SQL),
    (covid.covid_location_summary, covid.COVID_LOCATION_SUMMARY_SQL),
    (covid.covid_continent_daily_cases, covid.COVID_CONTINENT_DAILY_CASES_SQL),
    (covid.covid_weekly_new_cases, covid.COVID_WEEKLY_NEW_CASES_SQL),
    (covid.covid_rolling_7day_average, covid.COVID_ROLLING_7DAY_AVERAGE_SQL),
    (covid.covid_case_fatality, covid.COVID_CASE_FATALITY_SQL),
    (covid.covid_revisions, covid.COVID_REVISIONS_SQL),
    (retail.retail_clean, retail.RETAIL_CLEAN_SQL),
    (retail.retail_quarantine, retail.RETAIL_QUARANTINE_SQL),
    (retail.retail_reports_job, retail.RETAIL_REPORTS_JOB_SQL),
    (retail.retail_top_item, retail.RETAIL_TOP_ITEM_SQL),
    (retail.retail_peak_day, retail.RETAIL_PEAK_DAY_SQL),
    (retail.retail_lowest_country, retail.RETAIL_LOWEST_COUNTRY_SQL),
    (retail.retail_invoice_totals, retail.RETAIL_INVOICE_TOTALS_SQL),
    (retail.retail_monthly_country_revenue, retail.RETAIL_MONTHLY_COUNTRY_REVENUE_SQL),
    (retail.retail_customer_rfm, retail.RETAIL_CUSTOMER_RFM_SQL),
    (retail.retail_returns_by_stock, retail.RETAIL_RETURNS_BY_STOCK_SQL),
    (retail.retail_top_items_per_country, retail.RETAIL_TOP_ITEMS_PER_COUNTRY_SQL),
    (retail.retail_description_variants, retail.RETAIL_DESCRIPTION_VARIANTS_SQL),
    (retail.retail_stock_daily_units, retail.RETAIL_STOCK_DAILY_UNITS_SQL),
    (retail.retail_basket_pairs, retail.RETAIL_BASKET_PAIRS_SQL),
    (tweets.tweets_clean, tweets.TWEETS_CLEAN_SQL),
    (tweets.tweet_batch_job, tweets.TWEET_SNAPSHOT_SQL),
    (tweets.tweets_language_count, tweets.TWEETS_LANGUAGE_COUNT_SQL),
    (tweets.tweets_top_language, tweets.TWEETS_TOP_LANGUAGE_SQL),
    (tweets.tweets_peak_day, tweets.TWEETS_PEAK_DAY_SQL),
    (tweets.tweets_daily_language_counts, tweets.TWEETS_DAILY_LANGUAGE_COUNTS_SQL),
    (tweets.tweets_hashtag_counts, tweets.TWEETS_HASHTAG_COUNTS_SQL),
    (tweets.tweets_top_users, tweets.TWEETS_TOP_USERS_SQL),
    (tweets.tweets_followers_by_language, tweets.TWEETS_FOLLOWERS_BY_LANGUAGE_SQL),
    (tweets.tweet_word_count, tweets.TWEET_WORD_COUNT_SQL),
    (tweets.tweet_flatten, tweets.TWEET_FLATTEN_SQL),
    (tweets.hashtag_extract, tweets.HASHTAG_EXTRACT_SQL),
    (tweets.tweet_search, tweets.TWEET_SEARCH_SQL),
    (tweets.tweet_search_export_job, tweets.TWEET_SEARCH_EXPORT_JOB_SQL),
    (tweets.tweet_retweet_share, tweets.TWEET_RETWEET_SHARE_SQL),
    (tweets.tweet_user_activity, tweets.TWEET_USER_ACTIVITY_SQL),
    (tweets.tweet_hashtag_daily_trend, tweets.TWEET_HASHTAG_DAILY_TREND_SQL),
    (tweets.tweet_hashtag_cooccurrence, tweets.TWEET_HASHTAG_COOCCURRENCE_SQL),
    (tracks.track_catalog_load, tracks.TRACK_CATALOG_LOAD_SQL),
    (tracks.popular_songs, tracks.POPULAR_SONGS_SQL),
    (tracks.track_duplicate_titles, tracks.TRACK_DUPLICATE_TITLES_SQL),
    (tracks.track_popularity_by_year, tracks.TRACK_POPULARITY_BY_YEAR_SQL),
    (tracks.catalog_artist_tracks, tracks.CATALOG_ARTIST_TRACKS_SQL),
    (tracks.artist_mention_counts, tracks.ARTIST_MENTION_COUNTS_SQL),
    (mentions.mentions_parse, mentions.MENTIONS_PARSE_SQL),
    (mentions.mentions_dedupe, mentions.MENTIONS_DEDUPE_SQL),
    (mentions.mentions_bad_messages, mentions.MENTIONS_BAD_MESSAGES_SQL),
    (mentions.mentions_unknown_tracks, mentions.MENTIONS_UNKNOWN_TRACKS_SQL),
    (mentions.mentions_per_user, mentions.MENTIONS_PER_USER_SQL),
    (mentions.mentions_daily_per_track, mentions.MENTIONS_DAILY_PER_TRACK_SQL),
    (mentions.message_word_count, mentions.MESSAGE_WORD_COUNT_SQL),
    (streams.mention_stream_landing, streams.MENTION_STREAM_LANDING_SQL),
    (streams.stream_word_count, streams.STREAM_WORD_COUNT_SQL),
    (streams.message_tail, streams.MESSAGE_TAIL_SQL),
    (streams.stream_track_mention_counts, streams.STREAM_TRACK_MENTION_COUNTS_SQL),
    (streams.stream_mentions_dedupe, streams.STREAM_MENTIONS_DEDUPE_SQL),
    (streams.stream_hourly_mentions, streams.STREAM_HOURLY_MENTIONS_SQL),
    (streams.stream_late_arrivals, streams.STREAM_LATE_ARRIVALS_SQL),
    (streams.stream_user_sessions, streams.STREAM_USER_SESSIONS_SQL),
    (streams.mention_stream_word_count_latest, streams.MENTION_STREAM_WORD_COUNT_LATEST_SQL),
    (streams.live_song_chart, streams.LIVE_SONG_CHART_SQL),
    (customers.retail_cohort_retention, customers.RETAIL_COHORT_RETENTION_SQL),
    (customers.retail_return_origins, customers.RETAIL_RETURN_ORIGINS_SQL),
    (attention.covid_cases_tweet_lag, attention.COVID_CASES_TWEET_LAG_SQL),
    (schedule.tweet_schedule_backfill, schedule.TWEET_SCHEDULE_BACKFILL_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_reference_sql(spark, tables, job, sql):
    assert_same_rows(job(spark, tables), tables, sql)


ODD_CASES = [c for c in CASES if c[0] in {
    covid.covid_statistics_job, covid.covid_load_quarantine, covid.covid_revisions, covid.covid_location_summary,
    covid.covid_rolling_7day_average, retail.retail_reports_job, retail.retail_basket_pairs, retail.retail_customer_rfm,
    retail.retail_description_variants, tweets.tweet_batch_job, tweets.tweets_hashtag_counts, tweets.tweets_top_users,
    tweets.tweet_flatten, tweets.tweet_user_activity, tracks.popular_songs, tracks.catalog_artist_tracks,
    tracks.track_duplicate_titles, mentions.mentions_bad_messages, mentions.mentions_per_user,
    mentions.mentions_unknown_tracks, streams.stream_user_sessions, streams.stream_late_arrivals,
    customers.retail_cohort_retention, customers.retail_return_origins, attention.covid_cases_tweet_lag,
}]


@pytest.mark.parametrize("job, sql", ODD_CASES, ids=[job.__name__ for job, _ in ODD_CASES])
def test_odd_rows_match_reference_sql(spark, odd_tables, job, sql):
    assert_same_rows(job(spark, odd_tables), odd_tables, sql)


def test_snapshot_upsert_equals_batch_snapshot(spark, tables):
    assert_same_rows(tweets.tweet_snapshot_upsert(spark, tables), tables, tweets.TWEET_SNAPSHOT_SQL)
