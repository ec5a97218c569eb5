"""From landed documents to token ids of clean training text.

Each stage takes the session, the documents that the stage before it kept and the folder of landed
tables. :func:`run` writes every stage's result as Parquet in the shared folder and reads it back,
so a lost executor costs no more than the stage it works on.

Documents without text or without an id pass every stage unless it says otherwise, columns that a
stage doesn't know stay as they are, and an empty table gives an empty one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundrisk.llm import byte_bpe, decontamination, jaccard_join, line_dedup, toxicity
from fundrisk.session import run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity, learnt from the labelled ones, is under 0.5."""
    model = toxicity.learn(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.score(docs, model).where("toxicity < 0.5").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without later copies of repeated line runs; those left with no text go."""
    cut = line_dedup.remove_repeated_lines(docs)
    kept = cut.where("n_removed_lines = 0 or trim(text) != ''")
    return kept.withColumn("n_chars", F.when(F.col("n_removed_lines") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group that shares 80 % of its five-word shingles.

    Of rows that repeat an id and its text one stays; different texts under one id are all kept or all dropped.
    """
    path = run_dir(spark, "near-duplicates")
    found = jaccard_join.near_duplicate_groups(docs).groupBy("doc_id").agg(F.max(F.col("component_id") != F.col("doc_id")).alias("later"))
    found.where("later").select("doc_id").write.parquet(f"{path}/later")
    docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id").write.parquet(f"{path}/repeated")
    later, repeated = (spark.read.parquet(f"{path}/{name}") for name in ("later", "repeated"))
    kept = docs.join(later, "doc_id", "left_anti")
    single = kept.join(repeated, "doc_id", "left_anti")  # only repeated ids have their texts shuffled
    return single.unionByName(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    leaked = decontamination.find_benchmark_items(docs, items).select(F.col("doc").alias("doc_id")).distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Byte-level BPE ids of each document's text."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return byte_bpe.encode(docs, ranks).select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents`` and return the last one's result."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
