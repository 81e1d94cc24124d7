"""Secrets of fixed kinds against plain matching, rare formats, and very long texts."""

from __future__ import annotations

import random
import re
import time

from tidewater.llm import secrets

FORMS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}


def plain(text):
    kinds = list(FORMS)
    found = [(m.start(), kinds.index(k), m.end()) for k, (form, group, least) in FORMS.items() for m in re.finditer(form, text or "") if len(m[group]) >= least]
    return [(a, kinds[k], b) for a, k, b in sorted(found)]


def test_fixed_kinds_equal_plain_matching(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    found = secrets.find_secrets(docs, secrets.learn_formats(docs)).collect()
    assert len(found) == len(texts)
    assert all([(s.start, s.kind, s.end) for s in r.spans if s.kind != "format"] == plain(texts[r.doc_id]) for r in found)


def test_long_text_and_rare_format(spark):
    # Made-up credentials: 4,000 of one format, 40 of another, and one of each that stands alone.
    rng = random.Random(3)
    common = lambda: "".join(rng.choices("0123456789abcdef", k=24))
    rare = lambda: "ZK" + "".join(rng.choices("QWXYZ", k=18)) + "".join(rng.choices("0123456789", k=6))
    rows = [f"é password = {common()} ordinaryword{i}words" for i in range(4000)] + [f"token: {rare()}" for _ in range(40)]
    rows += [f"ü {common()} ü", f"see {rare()}", "", None, " ".join(f"é secret={common()}" for _ in range(40_000))]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(rows)], "doc_id long, text string, doc string, spans int")
    formats = secrets.learn_formats(docs)
    start = time.monotonic()
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secrets.find_secrets(docs, formats).collect()}
    assert time.monotonic() - start < 60
    assert found[4040] == [("format", 2, 26)] and found[4041] == [("format", 4, 30)]
    assert found[4042] == found[4043] == [] and len(found[4044]) == 40_000
    assert secrets.find_secrets(docs.limit(0), formats).count() == 0 and secrets.learn_formats(docs.limit(0)) is None
