"""Each cleaning, parsing and grouping step of the jobs, run on its own over a whole input table.

The jobs chain these steps; running one alone shows exactly what it does to
real rows and lets it be checked in isolation. Every function takes
(spark, folder of input tables) and reads the whole table it works on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import functions as fx
from tidewater.operators.grouping import ascending, descending, group_avg, group_count, group_sum, word_count
from tidewater.plans import covid
from tidewater.plans.mentions import DECODED_VALUE_SQL
from tidewater.session import read_input


def _retail(spark: SparkSession, tables: str) -> DataFrame:
    return read_input(spark, tables, "retail_lines")


def _tweets(spark: SparkSession, tables: str) -> DataFrame:
    return read_input(spark, tables, "tweet_rows")


def _values(spark: SparkSession, tables: str) -> DataFrame:
    messages = read_input(spark, tables, "mention_messages")
    return messages.select("partition", "offset", fx.decode_payload("value").alias("value"))


# ---------------------------------------------------------------- projections and filters

def project(spark: SparkSession, tables: str) -> DataFrame:
    """Keep named columns: the description and quantity of every invoice line."""
    return _retail(spark, tables).select("description", "quantity")


def derive_column(spark: SparkSession, tables: str) -> DataFrame:
    """Add a column computed from others: each line's value (quantity times unit price)."""
    return _retail(spark, tables).withColumn("value", F.col("quantity") * F.col("unitprice"))


def project_expr(spark: SparkSession, tables: str) -> DataFrame:
    """Project aliased SQL expressions: message position and decoded value."""
    return read_input(spark, tables, "mention_messages").selectExpr(
        "partition", "offset", "make_valid_utf8(CAST(value AS STRING)) AS value")


def rename_column(spark: SparkSession, tables: str) -> DataFrame:
    """Name a column: the scraper's ``languange`` becomes ``language``."""
    return _tweets(spark, tables).withColumnRenamed("languange", "language")


def filter_equals(spark: SparkSession, tables: str, stock_code: str = "84077") -> DataFrame:
    """Keep lines whose stock code equals a literal (null never equals)."""
    return _retail(spark, tables).where(F.col("stockcode") == stock_code)


def filter_not_null(spark: SparkSession, tables: str) -> DataFrame:
    """Keep typed COVID lines that report new cases."""
    typed = covid.type_covid_lines(read_input(spark, tables, "covid_daily"))
    return typed.where(F.col("new_cases").isNotNull()).select("location", "date", "new_cases")


# ---------------------------------------------------------------- aggregation, ranking and sorting

def group_sum_quantity(spark: SparkSession, tables: str) -> DataFrame:
    """Units per raw stock code; negative quantities net off."""
    return group_sum(_retail(spark, tables), ["stockcode"], "quantity", "total_quantity")


def group_count_language(spark: SparkSession, tables: str) -> DataFrame:
    """Scraped rows per language and calendar day text (first ten characters of the date)."""
    rows = _tweets(spark, tables).withColumn("day", F.substring("date", 1, 10))
    return group_count(rows, ["languange", "day"], "total")


def group_avg_price(spark: SparkSession, tables: str) -> DataFrame:
    """Mean unit price per country."""
    return group_avg(_retail(spark, tables), ["country"], "unitprice", "avg_unitprice")


def sort_multi_key(spark: SparkSession, tables: str) -> DataFrame:
    """Every peak row sorted by new cases (most first), then location."""
    peaks = covid.peak_new_cases(covid.type_covid_lines(read_input(spark, tables, "covid_daily")))
    return peaks.orderBy(*descending("new_cases"), *ascending("location"))


def word_count_values(spark: SparkSession, tables: str) -> DataFrame:
    """Word frequencies over all scraped tweet texts, case and punctuation kept."""
    return word_count(_tweets(spark, tables), "tweet")


# ---------------------------------------------------------------- column functions

def upper_case(spark: SparkSession, tables: str) -> DataFrame:
    """Invoice descriptions upper-cased."""
    return _retail(spark, tables).select(F.upper("description").alias("description"))


def trim_spaces(spark: SparkSession, tables: str) -> DataFrame:
    """Invoice descriptions without edge spaces."""
    return _retail(spark, tables).select(F.trim("description").alias("description"))


def collapse_whitespace(spark: SparkSession, tables: str) -> DataFrame:
    """Invoice descriptions with whitespace runs collapsed to one space."""
    return _retail(spark, tables).select(fx.collapse_whitespace("description").alias("description"))


def strip_trailing_punct(spark: SparkSession, tables: str) -> DataFrame:
    """Invoice descriptions without one final period or comma."""
    return _retail(spark, tables).select(fx.strip_trailing_punct("description").alias("description"))


def strip_symbols(spark: SparkSession, tables: str) -> DataFrame:
    """Tweet texts without symbols, marks and controls."""
    return _tweets(spark, tables).select(fx.strip_symbols("tweet").alias("tweet"))


def strip_apostrophes(spark: SparkSession, tables: str) -> DataFrame:
    """User names without apostrophes."""
    return _tweets(spark, tables).select(fx.strip_apostrophes("username").alias("username"))


def unwrap_bytes_literal(spark: SparkSession, tables: str) -> DataFrame:
    """User names with bytes literals unwrapped."""
    return _tweets(spark, tables).select(fx.unwrap_bytes_literal("username").alias("username"))


def flatten_list_literal(spark: SparkSession, tables: str) -> DataFrame:
    """Hashtag list texts without brackets and quotes."""
    return _tweets(spark, tables).select(fx.flatten_list_literal("all_hashtags").alias("all_hashtags"))


def split_field(spark: SparkSession, tables: str) -> DataFrame:
    """The first three pipe-separated fields of every message."""
    values = _values(spark, tables)
    return values.select("partition", "offset", *[fx.split_field("value", i).alias(f"field{i}") for i in range(3)])


def extract_track_id(spark: SparkSession, tables: str) -> DataFrame:
    """The track id of every message's URL."""
    values = _values(spark, tables)
    return values.select("partition", "offset", fx.extract_track_id(fx.split_field("value", 2)).alias("id_song"))


def parse_timestamp(spark: SparkSession, tables: str) -> DataFrame:
    """Invoice times parsed from month/day/year text."""
    return _retail(spark, tables).select("invoicedate", fx.parse_invoice_time("invoicedate").alias("parsed"))


def to_day(spark: SparkSession, tables: str) -> DataFrame:
    """The calendar day of every invoice time."""
    return _retail(spark, tables).select("invoicedate", fx.utc_day(fx.parse_invoice_time("invoicedate")).alias("day"))


def decode_payload(spark: SparkSession, tables: str) -> DataFrame:
    """Every message value decoded as UTF-8."""
    return _values(spark, tables)


def tokenize(spark: SparkSession, tables: str) -> DataFrame:
    """Every whitespace-separated word of every scraped tweet."""
    return _tweets(spark, tables).select(F.explode(fx.tokenize("tweet")).alias("word"))


def flatten_newlines(spark: SparkSession, tables: str) -> DataFrame:
    """Tweet texts with line feeds as spaces."""
    return _tweets(spark, tables).select(fx.flatten_newlines("tweet").alias("tweet"))


def extract_hashtags(spark: SparkSession, tables: str) -> DataFrame:
    """Hashtags written in every tweet object's text."""
    objects = read_input(spark, tables, "tweet_objects")
    return objects.select("id", fx.extract_hashtags("full_text").alias("hashtags"))


def pluck_field(spark: SparkSession, tables: str) -> DataFrame:
    """Hashtag entity texts of every tweet object."""
    objects = read_input(spark, tables, "tweet_objects")
    return objects.select("id", fx.pluck(F.col("entities.hashtags"), "text").alias("hashtags"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

PROJECT_SQL = "SELECT description, quantity FROM retail_lines"
DERIVE_COLUMN_SQL = "SELECT *, quantity * unitprice AS value FROM retail_lines"
RENAME_COLUMN_SQL = "SELECT date, tweet, username, all_hashtags, followers, languange AS language FROM tweet_rows"
FILTER_EQUALS_SQL = "SELECT * FROM retail_lines WHERE stockcode = '84077'"
FILTER_NOT_NULL_SQL = f"SELECT location, date, new_cases FROM ({covid.COVID_TYPED_SQL}) WHERE new_cases IS NOT NULL"
GROUP_SUM_SQL = "SELECT stockcode, CAST(sum(quantity) AS BIGINT) AS total_quantity FROM retail_lines GROUP BY 1"
GROUP_COUNT_SQL = "SELECT languange, substr(date, 1, 10) AS day, count(*) AS total FROM tweet_rows GROUP BY 1, 2"
GROUP_AVG_SQL = "SELECT country, avg(unitprice) AS avg_unitprice FROM retail_lines GROUP BY 1"
SORT_MULTI_KEY_SQL = f"SELECT * FROM ({covid.COVID_PEAK_NEW_CASES_SQL}) ORDER BY new_cases DESC, location"
WORD_COUNT_SQL = r"""
SELECT word, count(*) AS count FROM (
  SELECT unnest(regexp_split_to_array(tweet, '[ \t\n\v\f\r]+')) AS word FROM tweet_rows WHERE tweet IS NOT NULL)
WHERE word <> '' GROUP BY word
"""
UPPER_CASE_SQL = "SELECT replace(upper(description), 'ẞ', 'SS') AS description FROM retail_lines"
TRIM_SPACES_SQL = "SELECT trim(description, ' ') AS description FROM retail_lines"
COLLAPSE_WHITESPACE_SQL = r"SELECT regexp_replace(description, '[ \t\n\v\f\r]+', ' ', 'g') AS description FROM retail_lines"
STRIP_TRAILING_PUNCT_SQL = "SELECT regexp_replace(description, '[.,]$', '') AS description FROM retail_lines"
STRIP_SYMBOLS_SQL = r"SELECT regexp_replace(tweet, '[^\p{L}\p{N}\p{P}\p{Z}]', '', 'g') AS tweet FROM tweet_rows"
STRIP_APOSTROPHES_SQL = "SELECT replace(username, '''', '') AS username FROM tweet_rows"
UNWRAP_BYTES_LITERAL_SQL = (r"SELECT replace(regexp_replace(username, '^b''(.*)''$', '\1', 's'), '''', '') AS username "
                            "FROM tweet_rows")
FLATTEN_LIST_LITERAL_SQL = r"SELECT regexp_replace(all_hashtags, '[\[\]'']', '', 'g') AS all_hashtags FROM tweet_rows"
FLATTEN_NEWLINES_SQL = "SELECT replace(tweet, chr(10), ' ') AS tweet FROM tweet_rows"
TOKENIZE_SQL = r"""
SELECT word FROM (SELECT unnest(regexp_split_to_array(tweet, '[ \t\n\v\f\r]+')) AS word FROM tweet_rows
                  WHERE tweet IS NOT NULL) WHERE word <> ''
"""
_INVOICE_TIME = ("CASE WHEN regexp_full_match(invoicedate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}') "
                 "THEN try_strptime(invoicedate, '%m/%d/%Y %H:%M') END")
PARSE_TIMESTAMP_SQL = f"SELECT invoicedate, {_INVOICE_TIME} AS parsed FROM retail_lines"
TO_DAY_SQL = f"SELECT invoicedate, CAST({_INVOICE_TIME} AS DATE) AS day FROM retail_lines"
EXTRACT_HASHTAGS_SQL = r"SELECT id, regexp_extract_all(full_text, '#([\p{L}\p{N}_]+)', 1) AS hashtags FROM tweet_objects"
PLUCK_FIELD_SQL = "SELECT id, list_transform(entities.hashtags, lambda h: h.text) AS hashtags FROM tweet_objects"


def _message_sql():
    decoded = f"SELECT partition, \"offset\", {DECODED_VALUE_SQL} AS value FROM mention_messages"
    fields = f"SELECT partition, \"offset\", string_split(value, '|') AS parts FROM ({decoded})"
    return {
        "decode": decoded,
        "split": f"SELECT partition, \"offset\", parts[1] AS field0, parts[2] AS field1, parts[3] AS field2 FROM ({fields})",
        "track": f"SELECT partition, \"offset\", regexp_extract(parts[3], '/track/([a-zA-Z0-9]+)', 1) AS id_song "
                 f"FROM ({fields})",
    }


_MESSAGE_SQL = _message_sql()
DECODE_PAYLOAD_SQL = _MESSAGE_SQL["decode"]
PROJECT_EXPR_SQL = _MESSAGE_SQL["decode"]
SPLIT_FIELD_SQL = _MESSAGE_SQL["split"]
EXTRACT_TRACK_ID_SQL = _MESSAGE_SQL["track"]
