"""Personal data of known kinds against plain matching in Python, and what contexts add."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tidewater.llm import personal_data

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def known(text):
    """Spans of the known kinds by their plain forms."""
    spans = []
    for kind, form in FORMS.items():
        for m in re.finditer(form, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            fits = {"email": True, "ip": kind == "ip" and all(int(p[-9:]) <= 255 and not p[:-9].strip("0") for p in m[0].split(".")),
                    "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]
            if fits:
                spans.append((kind, m.start(), m.end()))
    return spans


def split(row):
    spans = [tuple(s) for s in row.spans]
    return [s for s in spans if s[0] != "context"], [s for s in spans if s[0] == "context"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_known_kinds_equal_plain_matching(spark, data_root, folder):
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet")
    texts = {}
    for r in docs.collect():
        texts.setdefault(r.doc_id, []).append(known(r.text))
    found = personal_data.find_personal_data(docs).collect()
    assert len(found) == docs.count() and any(r.spans for r in found)
    assert all(split(r)[0] in texts[r.doc_id] for r in found)


def test_tricky_forms(spark):
    # Made-up texts with forms that touch, overlap, fail or run very long.
    texts = [None, "", "a@b.c_d@e.f", "a@b@c.d.", "x@y", "é😀 a.b@c-d.e-f, 1.2.3.4.5.6.7.8", "256.1.1.1 1.1.1.256 001.002.0003.4 1.2.3.99999999999999", "4111 1111 1111 1111",
             "4111  1111 1111 1111", "4111-1111-1111-1111-", "4111111111111112", "+1 (017) 555-7713. +12", "++49 30 123456-78)", "1.1.1.1.", "9" * 40000, "a" * 40000 + "@",
             "+1" + "2 " * 30000, "x@y.z " * 3000, "1.2.3.4 " * 5000, "."]
    docs = spark.createDataFrame([(i, t, 1, "z") for i, t in enumerate(texts)], "doc_id long, text string, row int, known string")
    for r in personal_data.find_personal_data(docs).collect():
        assert split(r)[0] == known(texts[r.doc_id]), (texts[r.doc_id] or "")[:60]
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0


def test_contexts_find_what_forms_miss(spark):
    # Made-up phone and order numbers. Ten callers show that "call" precedes personal numbers; "order" never does.
    texts = [f"Please call +1 (200) 555-{1000 + i} today" for i in range(40)] + ["call +1 (200) 55-1, now"]
    texts += [f"your order 2000{i}77 is late" for i in range(40)] + ["nothing here"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    extra = {r.doc_id: split(r)[1] for r in personal_data.find_personal_data(docs).collect()}
    assert {doc: spans for doc, spans in extra.items() if spans} == {40: [("context", 5, 18)]}
    plan = personal_data.find_personal_data(docs)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_running_totals(spark):
    row = spark.range(1).select(personal_data.running_totals(F.sequence(F.lit(1), F.lit(20000))).alias("t")).first()
    assert row.t == [k * (k + 1) // 2 for k in range(1, 20001)]
