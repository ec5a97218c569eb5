"""One job for each training-data operator, over the whole tables of a folder.

Every job takes a session and the folder, like the jobs of :mod:`fundrisk.jobs`. Jobs that report
on texts return digests of what their operator put out, so results can be compared across runs
and machines without moving the texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundrisk.llm import (
    byte_bpe, chat_format, decontamination, fill_in_middle, jaccard_join, line_dedup, quality, sharding, substring_dedup, super_minhash,
    token_alignment, token_files, toxicity,
)
from fundrisk.session import run_dir


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document and what they decode to, as digests."""
    ranks = byte_bpe.read_ranks(_tokenizer("byte_bpe_50k.tiktoken"))
    decoded = byte_bpe.decode(byte_bpe.encode(_table(spark, sf_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as one stream of word-BPE ids and report what the files hold."""
    path = run_dir(spark, "token-files")
    with open(_tokenizer("word_bpe_49k.json"), "rb") as file:
        token_files.write(_table(spark, sf_dir, "documents"), file.read(), path, end_id=1)
    return token_files.read(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with later copies of repeated line runs deleted."""
    return line_dedup.remove_repeated_lines(_table(spark, sf_dir, "documents"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Eight shards of nearly equal bytes in which equal texts stay together."""
    shards = sharding.assign_shards(_table(spark, sf_dir, "documents"), 8)
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repetition and symbol counts of every document and whether it is kept."""
    found = quality.measure(_table(spark, sf_dir, "documents"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("in_band")).alias("kept"), "ratio", "bad_chunks",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learnt without the fifth of the labels that is held out by a hash of the id."""
    docs, labels = _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels")
    held_out = F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 5 == 0
    model = toxicity.learn(docs, labels.where(~held_out))
    return toxicity.score(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "evidence"
    )


def documents_with_benchmark_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it was found."""
    found = decontamination.find_benchmark_items(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))
    return found.withColumnsRenamed({"doc": "doc_id", "item": "item_id"})


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations as token ids with a loss mask, write them, and report on what is read back."""
    ranks = byte_bpe.read_ranks(_tokenizer("byte_bpe_50k.tiktoken"))
    path = run_dir(conversations.sparkSession, "chat")
    chat_format.format_turns(conversations, ranks).write.parquet(path)
    return chat_format.digest_conversations(chat_format.read_turns(conversations.sparkSession.read.parquet(path), ranks))


def documents_without_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier document has."""
    found = substring_dedup.remove_repeated_passages(_table(spark, sf_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles, directly or through others."""
    return jaccard_join.near_duplicate_groups(_table(spark, sf_dir, "documents"), size=4, percent=85)


def _sha256(text: str) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def fill_in_middle_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Half of the documents with their middle at the end, and the texts put together again from them, as digests."""
    made = fill_in_middle.fill_in_middle(_table(spark, sf_dir, "documents"))
    return made.withColumn("restored", fill_in_middle.restored()).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", _sha256("output").alias("output_sha256"), _sha256("restored").alias("restored_sha256")
    )


def aligned_vocabularies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's groups of tokens that two vocabularies share, and how well its links are supported by all documents."""
    with open(_tokenizer("byte_bpe_50k.json"), "rb") as one, open(_tokenizer("piece_bpe_32k.model"), "rb") as other:
        ranks, model = token_alignment.byte_level_ranks(one.read()), other.read()
    folder = run_dir(spark, "token-alignment")
    rows = token_alignment.align(_table(spark, sf_dir, "documents"), ranks, model)
    rows.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/aligned")
    aligned = spark.read.parquet(f"{folder}/aligned")
    token_alignment.link_counts(aligned).write.parquet(f"{folder}/counts")
    support = token_alignment.link_support(aligned, spark.read.parquet(f"{folder}/counts"), "row")
    n = F.size("links").cast("long")
    digest = F.when(F.col("groups") == "", "").otherwise(_sha256("groups")).alias("groups_sha256")
    found = aligned.select("row", "doc_id", "n_a", "n_b", n.alias("n_groups"), n.alias("n_links"), digest)
    sums = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")]
    return found.join(support, "row", "left").select("doc_id", "n_a", "n_b", "n_groups", "n_links", *sums, "groups_sha256")


def near_duplicates_kept(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their four-word shingles, and the one of each group that is kept."""
    found = super_minhash.near_duplicates(_table(spark, sf_dir, "documents"), size=4)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
