"""Declared input and output schemas.

Passing these to readers avoids a schema-inference pass over the data and
keeps column types stable from run to run.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 34 COVID columns in file order, with their declared types. The loader
# maps raw cells to these names by position, not by header text.
COVID_COLUMNS: list[tuple[str, str]] = [
    ("iso_code", "string"), ("continent", "string"), ("location", "string"), ("date", "date"),
    ("total_cases", "bigint"), ("new_cases", "bigint"), ("total_deaths", "bigint"), ("new_deaths", "bigint"),
    ("total_cases_per_million", "double"), ("new_cases_per_million", "double"),
    ("total_deaths_per_million", "double"), ("new_deaths_per_million", "double"),
    ("new_tests", "bigint"), ("total_tests", "bigint"),
    ("total_tests_per_thousand", "double"), ("new_test_per_thousand", "double"),
    ("new_tests_smoothed", "double"), ("new_tests_smoothed_per_thousand", "double"),
    ("tests_units", "string"), ("stringency_index", "double"), ("population", "bigint"),
    ("population_density", "double"), ("median_age", "double"), ("aged_65_older", "double"),
    ("aged_70_older", "double"), ("gdp_per_capita", "double"), ("extreme_poverty", "double"),
    ("cardiovasc_death_rate", "double"), ("diabetes_prevalence", "double"), ("female_smokers", "double"),
    ("male_smokers", "double"), ("handwashing_facilities", "double"), ("hospital_beds_per_thousand", "double"),
    ("life_expectancy", "double"),
]

COVID_TYPED_DDL = ", ".join(f"{name} {kind}" for name, kind in COVID_COLUMNS)

RETAIL_SCHEMA = T.StructType([
    T.StructField("invoiceno", T.StringType()),
    T.StructField("stockcode", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("invoicedate", T.StringType()),
    T.StructField("unitprice", T.DoubleType()),
    T.StructField("customerid", T.LongType()),
    T.StructField("country", T.StringType()),
])

# The scraper's CSV header; "languange" is the header's own spelling.
TWEET_CSV_COLUMNS = ["date", "tweet", "username", "all_hashtags", "followers", "languange"]
TWEET_CSV_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in TWEET_CSV_COLUMNS])

TWEET_OBJECT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("full_text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("user", T.StructType([
        T.StructField("screen_name", T.StringType()),
        T.StructField("followers_count", T.LongType()),
    ])),
    T.StructField("entities", T.StructType([
        T.StructField("hashtags", T.ArrayType(T.StructType([T.StructField("text", T.StringType())]))),
    ])),
    T.StructField("retweeted_status", T.StructType([T.StructField("id", T.LongType())])),
])

TRACK_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("artists", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("popularity", T.IntegerType()),
    T.StructField("duration_ms", T.LongType()),
    T.StructField("explicit", T.IntegerType()),
    T.StructField("danceability", T.DoubleType()),
    T.StructField("energy", T.DoubleType()),
    T.StructField("acousticness", T.DoubleType()),
    T.StructField("valence", T.DoubleType()),
    T.StructField("tempo", T.DoubleType()),
])

# A message-bus record, as the Kafka source delivers it.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# A parsed mention, as landed in headerless CSV files.
MENTION_SCHEMA = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("urls", T.StringType()),
    T.StructField("id_song", T.StringType()),
])
