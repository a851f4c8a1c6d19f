"""Each operator of this package over a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from storepulse.llm import (
    centroid_clusters, decontamination, html_text, lexical_search, line_dedup, minhash_dedup, personal_data, sharding,
    substring_dedup, token_counts, toxicity, vector_search,
)

#: Of the labels, those whose remainder by FOLDS is 0 are held out from learning.
FOLDS = 5


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of the documents that an earlier document has as well."""
    return substring_dedup.repeated_passages(_table(spark, data_dir, "documents"))


def token_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document under the unigram pieces in TOKENIZER_DIR."""
    pieces = token_counts.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return token_counts.count_tokens(_table(spark, data_dir, "documents"), pieces)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document."""
    return personal_data.personal_data(_table(spark, data_dir, "documents"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents' texts without repeated lines."""
    return line_dedup.remove_repeated_lines(_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near duplicates; `kept` marks the one that stays."""
    groups = minhash_dedup.near_duplicate_groups(_table(spark, data_dir, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return vector_search.nearest_vectors(_table(spark, data_dir, "embeddings"), "vec_id % 50 = 0")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    return html_text.extract_text(_table(spark, data_dir, "pages"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark passage."""
    return decontamination.benchmark_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, learned from the labels that are not held out."""
    labels = _table(spark, data_dir, "labels").where(~_held_out())
    scores = toxicity.score_toxicity(_table(spark, data_dir, "documents"), labels)
    predicted = (F.col("score") >= 0.5).cast("int")
    return scores.select("doc_id", _held_out().alias("held_out"), "score", predicted.alias("predicted"), "spans")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.rank_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vectors in 40 clusters, after five rounds."""
    return centroid_clusters.cluster_vectors(_table(spark, data_dir, "embeddings"), clusters=40, rounds=5, size=64, seed="2:")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents in 16 shards with nearly equal bytes of text."""
    placed = sharding.shard_documents(_table(spark, data_dir, "documents"), 16)
    columns = ["doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot"]
    return placed.select(*columns, F.lit(None).cast("int").alias("grown_shard"))
