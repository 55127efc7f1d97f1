"""Turn raw documents into training tokens: select, deduplicate, decontaminate, encode.

Every stage takes the documents that the one before it kept and decides on its own input.  ``run`` writes each
stage's result as Parquet under the session's work folder and reads it back for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.bpe import encode_texts, read_vocabulary
from starforge.llm.decontaminate import find_leaks
from starforge.llm.jaccard_join import jaccard_components
from starforge.llm.joins import small_side
from starforge.llm.quality import safety_grades, select_documents
from starforge.llm.repeats import remove_repeats
from starforge.session import checkpoint_dir, fresh_dir
from starforge.sources.tables import read_table


def with_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with an id for every row: those without one get ids of their own above the greatest."""
    top, missing = docs.agg(F.coalesce(F.max("doc_id"), F.lit(-1)), F.count_if(F.col("doc_id").isNull())).first()
    if not missing:
        return docs
    checkpoint_dir(docs.sparkSession)
    # Saved, so that later reads see the same ids.
    named = docs.where("doc_id is null").withColumn("doc_id", F.monotonically_increasing_id() + top + 1).checkpoint()
    return docs.where("doc_id is not null").unionByName(named)


def select_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that are probably sound and harmless, judged by a model of the rated ones among them."""
    return select_documents(docs, docs, safety_grades(read_table(spark, tables_dir, "labels"))).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document of least id of each group of near-equal documents.  Rows of one id stay together."""
    docs = with_ids(docs)
    extra = jaccard_components(docs).where("doc_id <> component_id").select("doc_id").distinct().checkpoint()
    return docs.join(small_side(extra), "doc_id", "left_anti").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; a document with nothing else goes.  Others keep their exact text."""
    cut = remove_repeats(docs).where("n_removed = 0 or n_removed < n_words")
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    return cut.withColumn("text", text).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark item."""
    docs = with_ids(docs)
    leaks = find_leaks(docs, read_table(spark, tables_dir, "benchmark")).select("doc_id").distinct().checkpoint()
    return docs.join(small_side(leaks), "doc_id", "left_anti").select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, by the word-end vocabulary in the folder that TOKENIZER_DIR names."""
    tokens = encode_texts(docs.select("doc_id", "text"), read_vocabulary(os.environ["TOKENIZER_DIR"]))
    return tokens.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality classifier", select_quality),
    ("n-gram Jaccard join", drop_near_copies),
    ("substring dedup", drop_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("BPE encoding and decoding", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``<tables_dir>/documents.parquet`` and return the last one's rows."""
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = fresh_dir(spark, f"corpus_pipeline/{number}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
