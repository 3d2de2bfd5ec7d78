"""Corpus queries: functions of (spark, tables) over a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somnus.llm import alignment, decontamination, html_text, jaccard_join, line_dedup, mixing, order_minhash, packing, topk_search, toxicity, warc


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 vectors of highest inner product for every twentieth vector, exactly."""
    whole = _table(spark, tables, "embeddings").select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("terms"),
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))).alias("finite"))
    vectors = whole.where("finite").select("vec_id", "terms")
    return topk_search.top_k(vectors.where(F.col("vec_id") % 20 == 0), vectors, k=20)


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """A toxicity score for every document, learned from two thirds of the labels."""
    docs, labels = _table(spark, tables, "documents"), _table(spark, tables, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.fit_toxicity(docs, labels.where(~held_out))
    return toxicity.score_toxicity(docs.select("doc_id", "text"), model, threshold=0.7).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity_score").alias("score"), F.col("is_toxic").cast("int").alias("predicted"))


def page_archives(spark: SparkSession, tables: str) -> DataFrame:
    """Archive every page as WARC transactions, then read the archives back and
    tell which pages repeat the payload of another."""
    captures = warc.read_captures(spark, warc.write_captures(_table(spark, tables, "pages")))
    return captures.select(
        F.col("metadata.page_id").alias("page_id"), F.col("response.payload_bytes").alias("payload_bytes"),
        F.col("response.payload_digest").alias("payload_digest"), F.col("response.record_type").alias("record_type"),
        F.col("metadata.refers_to").alias("refers_to"), F.col("request.uri").alias("url"))


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document a mixture of the sources takes, with
    sources weighted 1, 2, 3 in turn and at most three passes over a source."""
    docs = _table(spark, tables, "documents").select("doc_id", "text", "source")
    return mixing.taken_words(docs, weights=(1, 2, 3), max_repeats=3)


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into training sequences of 1024 tokens, related ones together."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(_table(spark, tables, "documents"), path, window=1024, end_id=0, with_ids=False)


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it, with their likeness."""
    return order_minhash.compared_with_edits(_table(spark, tables, "documents"))


def similar_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Components of documents whose three-word shingles agree to 90 percent."""
    return jaccard_join.similar_documents(_table(spark, tables, "documents"), shingle_words=3, percent=90)


def deduplicated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the passages that an earlier one already holds."""
    return line_dedup.drop_repeated_passages(_table(spark, tables, "documents"))


def main_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page."""
    pages = html_text.extract_main_text(_table(spark, tables, "pages"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.char_length("main_text").cast("long").alias("n_chars"))


def aligned_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """How two tokenizers' tokens of every document correspond, and how common their links are."""
    folder = os.environ["TOKENIZER_DIR"]
    files = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    aligned = alignment.align_tokenizers(_table(spark, tables, "documents"), *files)
    return aligned.withColumn("groups_sha256", F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")).drop("groups")


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """What every document holds of the benchmark's items, in passages of ten words or more."""
    overlap = decontamination.benchmark_overlap(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))
    return overlap.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                          F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
