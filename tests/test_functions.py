"""Edge cases of the column functions, on small rows built here.

All rows in this module (user names, links, tweet texts, dates) are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidewater.functions import (
    clean_description, clean_tweet_text, extract_hashtags, extract_track_id, flatten_list_literal, list_literal,
    list_literal_items, parse_count, parse_double, parse_event_time, parse_invoice_time, parse_iso_day, split_field,
    tokenize, unwrap_bytes_literal, week_start,
)


def one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {kind}")


def apply(spark, fn, values, kind="string"):
    return [r[0] for r in one_column(spark, values, kind).select(fn(F.col("x"))).collect()]


def test_clean_description_order_of_steps(spark):
    got = apply(spark, clean_description, ["  red   mug. ", "lamp .", "lamp..", "\tlamp", "straße", None, "a.\n"])
    assert got == ["RED MUG", "LAMP ", "LAMP.", " LAMP", "STRASSE", None, "A. "]


def test_clean_tweet_text_removes_symbols_and_joins_neighbours(spark):
    got = apply(spark, clean_tweet_text, ["Año😷 $5 #ok", "a\tb", "line\nfeed", "x+y^z~|w", None])
    assert got == ["Año 5 #ok", "ab", "line feed", "xyzw", None]


def test_unwrap_bytes_literal(spark):
    got = apply(spark, unwrap_bytes_literal, ["b'ana'", "bob", "b'o'neil'", "O'Hara", None])
    assert got == ["ana", "bob", "oneil", "OHara", None]


def test_flatten_list_literal(spark):
    assert apply(spark, flatten_list_literal, ["['a', 'b']", "[]", None]) == ["a, b", "", None]


def test_split_field_missing_is_null(spark):
    rows = one_column(spark, ["d|u|x/track/T1?si=2", "d|u", "", None, "a|b|c|d"]).select(
        split_field("x", 0).alias("f0"), split_field("x", 2).alias("f2")).collect()
    assert [tuple(r) for r in rows] == [("d", "x/track/T1?si=2"), ("d", None), ("", None), (None, None), ("a", "c")]


def test_extract_track_id(spark):
    assert apply(spark, extract_track_id, ["x/track/T1?si=2", "x/album/A1", None, "/track/ab9_c"]) == \
        ["T1", "", None, "ab9"]


def test_parse_invoice_time_padding_and_invalid(spark):
    got = apply(spark, parse_invoice_time, ["3/4/2021 5:06", "03/04/2021 05:06", "2/30/2021 5:06",
                                            "2021-03-04 05:06", None])
    assert got == [dt.datetime(2021, 3, 4, 5, 6), dt.datetime(2021, 3, 4, 5, 6), None, None, None]


def test_parse_numbers(spark):
    cells = ["123", " 123.0 ", "-4.9", "1e3", "n/a", "NaN", "1,234", "12e", "--", "", " ", None, "99999999999999999999"]
    assert apply(spark, parse_count, ["9007199254740993", "-9007199254740993.9", "9223372036854775807", "9223372036854775808"]) == [
        9007199254740993, -9007199254740993, 9223372036854775807, None]
    assert apply(spark, parse_count, cells) == [123, 123, -4, 1000, None, None, None, None, None, None, None, None, None]
    assert apply(spark, parse_double, ["12.7", "+3", ".5", "5."]) == [12.7, 3.0, None, None]


def test_parse_days_and_times(spark):
    assert apply(spark, parse_iso_day, ["2021-02-28", "2021-02-30", "03/04/2021", "2021-2-3", " 2021-02-28", None]) == \
        [dt.date(2021, 2, 28), None, None, None, None, None]
    assert apply(spark, parse_event_time, ["2020-09-24 08:00:00", "2020-09-24 8:00:00", "2020-02-30 08:00:00"]) == \
        [dt.datetime(2020, 9, 24, 8, 0), None, None]


def test_week_start_is_monday(spark):
    days = [dt.date(2021, 3, 1), dt.date(2021, 3, 7), dt.date(2021, 3, 8)]
    assert apply(spark, week_start, days, "date") == [dt.date(2021, 3, 1), dt.date(2021, 3, 1), dt.date(2021, 3, 8)]


def test_tokenize_drops_empty_tokens(spark):
    assert apply(spark, tokenize, [" a  b a ", "\ta,\nA", "", None]) == [["a", "b", "a"], ["a,", "A"], [], None]


def test_extract_hashtags_unicode(spark):
    assert apply(spark, extract_hashtags, ["#café #a_1", "none", "#x#y"]) == [["café", "a_1"], [], ["x", "y"]]


def test_artist_list_items(spark):
    got = apply(spark, list_literal_items, ["['A', 'B']", "[\"O'Neil\", 'C']", "[]"])
    assert got == [["A", "B"], ["O'Neil", "C"], []]


@pytest.mark.parametrize("items, text", [(["a", "b"], "['a', 'b']"), ([], "[]")])
def test_list_literal(spark, items, text):
    df = spark.createDataFrame([(items,)], "x array<string>")
    assert df.select(list_literal("x")).first()[0] == text
