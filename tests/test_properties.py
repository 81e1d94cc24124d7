"""Column functions against plain-Python versions on generated text (many strings per Spark job)."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewater import functions as fx

# Generated text mixes the characters the functions treat specially with arbitrary ones.
SPECIAL = list(" \t\n\r\x0b\x0c.,'[]|/#_b") + ["track/", "/track/", "b'", "é", "😷", "$"]
TEXT = st.lists(st.sampled_from(SPECIAL) | st.characters(blacklist_categories=("Cs",)), max_size=12).map("".join)
BATCH = st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=60)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.too_slow])


def spark_apply(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def py_unwrap(v):
    m = re.fullmatch(r"b'(.*)'", v, flags=re.S)
    return (m.group(1) if m else v).replace("'", "")


@SETTINGS
@given(values=BATCH)
def test_list_marks_and_apostrophes(spark, values):
    assert spark_apply(spark, values, fx.flatten_list_literal) == [
        None if v is None else v.translate(str.maketrans("", "", "[]'")) for v in values]
    assert spark_apply(spark, values, fx.unwrap_bytes_literal) == [None if v is None else py_unwrap(v) for v in values]


@SETTINGS
@given(values=BATCH)
def test_whitespace_tokens_and_fields(spark, values):
    assert spark_apply(spark, values, fx.collapse_whitespace) == [
        None if v is None else re.sub(r"[ \t\n\x0b\x0c\r]+", " ", v) for v in values]
    assert spark_apply(spark, values, fx.tokenize) == [
        None if v is None else [w for w in re.split(r"[ \t\n\x0b\x0c\r]+", v) if w] for v in values]
    for i in range(3):
        assert spark_apply(spark, values, lambda c: fx.split_field(c, i)) == [
            None if v is None else (v.split("|")[i] if len(v.split("|")) > i else None) for v in values]


@SETTINGS
@given(values=BATCH)
def test_track_ids_and_trailing_punctuation(spark, values):
    def track(v):
        m = re.search(r"/track/([a-zA-Z0-9]+)", v)
        return m.group(1) if m else ""

    assert spark_apply(spark, values, fx.extract_track_id) == [None if v is None else track(v) for v in values]
    assert spark_apply(spark, values, fx.strip_trailing_punct) == [
        None if v is None else (v[:-1] if v[-1:] in (".", ",") else v) for v in values]
