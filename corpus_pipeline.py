"""Makes a training corpus of a documents table: toxic texts and near copies go,
repeated passages are cut, sources are mixed to their weights, and what is left
is packed into token sequences.

Each stage takes (spark, docs, tables) and returns a DataFrame. All but the last
return the columns of documents: doc_id, text, lang, source, n_chars.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somnus.llm.jaccard_join import similar_documents
from somnus.llm.line_dedup import drop_repeated_passages
from somnus.llm.mixing import mix_sources, shuffled_shards
from somnus.llm.packing import pack_documents
from somnus.llm.storage import stored
from somnus.llm.toxicity import fit_toxicity, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the classifier, fitted on all labels, doesn't reject."""
    model = fit_toxicity(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return score_toxicity(docs, model).where("not is_toxic").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The document with the smallest doc_id of every component of similar texts."""
    classes = similar_documents(docs, shingle_words=5, percent=80)
    copies = classes.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without passages that an earlier one holds; those with nothing else
    go. Repeated lines under 12 words stay, as ordinary texts share many of them."""
    cut = drop_repeated_passages(docs, min_line_words=12)
    nothing_left = (F.size("removed") > 0) & (F.trim("text") == "")
    return cut.where(~nothing_left).withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents as often as the source weights ask for, in training order."""
    return shuffled_shards(mix_sources(docs)).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pieces of sequences of 1024 tokens, with their token ids; every task packs
    the shards that it reads, so that the mixture stays as it was dealt."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), regroup=False)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("source_mixture", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents table, each written and read again by the next."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables))
    return STAGES[-1][1](spark, docs, tables)
