"""The whole corpus pipeline over small tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tidewater.llm import jobs
from tidewater.session import scratch_path


def test_every_stage_keeps_documents_and_their_columns(spark, odd_tables):
    docs = spark.read.parquet(f"{odd_tables}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, path = kept.count(), scratch_path(spark, "stage")
        stage(spark, kept, odd_tables).write.parquet(path)
        kept = spark.read.parquet(path)
        assert kept.columns == docs.columns, name
        assert 0 < kept.count() and (name == "source mix" or kept.count() <= before), name
    tokens = corpus_pipeline.STAGES[-1][1](spark, kept, odd_tables).collect()
    assert len(tokens) == kept.count()


def test_checksums_equal_the_plain_tokenizer(spark, odd_tables):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = sorted((r.doc_id, r.text or "") for r in spark.read.parquet(f"{odd_tables}/documents.parquet").collect())
    ids = [np.array([*plain.encode(text, add_special_tokens=False).ids, 2], "<u4") for _, text in texts]
    starts = np.cumsum([0, *map(len, ids[:-1])]).tolist()
    wanted = [(doc, start, len(x), zlib.crc32(x.tobytes())) for (doc, _), start, x in zip(texts, starts, ids, strict=True)]
    found = [(r.doc_id, r.start, r.n_tokens, r.ids_crc32) for r in jobs.document_tokens(spark, odd_tables).collect()]
    # Documents that share an id may stand in either order.
    assert len({doc for doc, *_ in wanted}) < len(wanted) or sorted(found) == wanted
    assert sorted((doc, n, crc) for doc, _, n, crc in found) == sorted((doc, n, crc) for doc, _, n, crc in wanted)
