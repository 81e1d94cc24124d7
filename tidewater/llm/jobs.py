"""Ready-made jobs over a folder of tables: one function of (spark, tables folder) for each operator."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import (
    chat, decontamination, language, layouts, lexical_search, main_text, mixing, near_duplicates, personal_data, phrases, quality, secrets,
    token_files, vector_search,
)
from tidewater.session import read_input, scratch_path


def _held_out(doc: str, parts: int, part: int) -> Column:
    """Whether a row belongs to the one part in ``parts`` that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc).cast("string")) % parts == part, F.lit(False))


def _listed_spans(found: DataFrame, kinds: list[str], added: str) -> DataFrame:
    """Per document the number of spans of each fixed kind, the digest of their list, and the list of all spans."""
    def listed(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    fixed = F.filter("spans", lambda s: s["kind"] != added)
    return found.select("doc_id", *[of(kind) for kind in kinds], F.sha2(listed(fixed), 256).alias("base_sha256"), listed("spans").alias("spans"))


def mixed_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Words that a mix of 150% of all words takes from every document, sources weighing 5, 2, 1 in turn."""
    mixed = mixing.mix_sources(read_input(spark, tables, "documents"), weights=(5, 2, 1), share=1.5, carry=["doc_id"])
    return mixed.select(F.col("row.doc_id").alias("doc_id"), "size", "source_size", "target", "taken")


def near_duplicates_of_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its group of texts that share 85% of their three-word shingles."""
    return near_duplicates.near_duplicate_groups(read_input(spark, tables, "documents"), similarity=0.85, shingle_words=3)


def best_inner_products(spark: SparkSession, tables: str) -> DataFrame:
    """For every vector whose id is divisible by 50, the 5 others with the largest inner products."""
    vectors = read_input(spark, tables, "embeddings")
    return vector_search.top_inner_products(vectors, is_query=F.col("vec_id") % 50 == 0, k=5, scale=256)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned from the three quarters whose hashed id isn't held out."""
    docs = read_input(spark, tables, "documents")
    held_out = _held_out("doc_id", 4, 2)
    return language.identify_languages(docs, language.train(docs.where(~held_out)), [F.col("doc_id"), held_out.alias("held_out")])


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, learned from the labels whose hashed id isn't held out."""
    docs, labels = read_input(spark, tables, "documents"), read_input(spark, tables, "labels")
    model = quality.train(docs, labels.where(~_held_out("doc_id", 3, 1)))
    scored = quality.score_quality(docs.select("doc_id", "text"), model)
    return scored.select(F.col("row.doc_id").alias("doc_id"), _held_out("row.doc_id", 3, 1).alias("held_out"), "score", "predicted")


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, exact or edited, with the items and how well they align."""
    return decontamination.find_leaks(read_input(spark, tables, "documents"), read_input(spark, tables, "benchmark"))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Credentials in every document: counts of the fixed patterns' matches, their digest, and all spans."""
    docs = read_input(spark, tables, "documents")
    return _listed_spans(secrets.find_secrets(docs, secrets.learn_formats(docs)), ["assign", "access", "hex"], "format")


def encoded(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Token files of ``docs`` in the shared folder, read back as one row per document."""
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    path = scratch_path(docs.sparkSession, "tokens")
    token_files.write_token_files(docs, path, definition, end=2)
    return token_files.read_documents(docs.sparkSession.read.schema(token_files.SCHEMA).parquet(path))


def document_tokens(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Token files of all documents, written and read back: where each one's ids start, how many, and their checksum.

    ``tokenizer`` is the path of a tokenizer's JSON, by default byte_bpe_50k.json in TOKENIZER_DIR.
    """
    return encoded(read_input(spark, tables, "documents"), tokenizer)


def repaired_conversations(spark: SparkSession, tables: str) -> DataFrame:
    """Every conversation with its turns repaired at least cost and rendered for a chat model."""
    return chat.format_conversations(read_input(spark, tables, "conversations"))


def page_main_text(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every page, learned from common layouts."""
    field = main_text.train(layouts.labelled_pages(spark))
    return main_text.extract_main_text(read_input(spark, tables, "pages"), field, ["page_id", "url"])


def document_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """Each language's 2000 strongest phrases of two to four words that occur at least 30 times."""
    return phrases.collocations(read_input(spark, tables, "documents"))


def benchmark_matches(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents that match each benchmark item best, by their words."""
    return lexical_search.search(read_input(spark, tables, "documents"), read_input(spark, tables, "benchmark"))


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document: counts of the known kinds, their digest, and all spans."""
    return _listed_spans(personal_data.find_personal_data(read_input(spark, tables, "documents")), ["email", "ip", "card", "phone"], "context")
