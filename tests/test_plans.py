"""The physical plans the reports rely on: pruning, pushdown, top-k, grouped limits, no Python."""

from __future__ import annotations

from tidewater.plans import covid, mentions, retail, tracks, tweets


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_column_pruning_reaches_the_scan(spark, tables):
    text = plan(covid.covid_average_new_cases(spark, tables))
    assert "ReadSchema: struct<location:string,new_cases:string>" in text


def test_peak_uses_a_grouped_limit_before_the_shuffle(spark, tables):
    text = plan(covid.covid_peak_new_cases(spark, tables))
    assert "WindowGroupLimit" in text


def test_single_winner_reports_are_top_k(spark, tables):
    assert "TakeOrderedAndProject" in plan(retail.retail_top_item(spark, tables))
    assert "TakeOrderedAndProject" in plan(tweets.tweets_top_language(spark, tables))


def test_stock_filter_is_pushed_to_the_scan(spark, tables):
    assert "EqualTo(stockcode,84077)" in plan(retail.retail_peak_day(spark, tables))


def test_reports_run_without_python_workers(spark, tables):
    for df in (retail.retail_clean(spark, tables), tweets.tweet_word_count(spark, tables),
               mentions.mentions_bad_messages(spark, tables), tracks.catalog_artist_tracks(spark, tables),
               covid.covid_rolling_7day_average(spark, tables)):
        text = plan(df)
        assert "Python" not in text and "ArrowEval" not in text


def test_rankings_limit_each_group_before_the_shuffle(spark, tables):
    for df in (tweets.tweets_top_users(spark, tables), retail.retail_top_items_per_country(spark, tables)):
        lines = [line for line in plan(df).split("\n") if "WindowGroupLimit" in line or "Exchange" in line]
        # The top-level ranking: a final limit, its exchange, and a partial limit feeding that exchange.
        assert "WindowGroupLimit" in lines[0] and "Exchange" in lines[1] and "WindowGroupLimit" in lines[2]
