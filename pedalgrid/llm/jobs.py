"""The corpus operators over the exported tables: functions of ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalgrid.llm import (
    compression_rules, inner_products, labelled, lexical_search, licenses, mixing, near_duplicates, packed_ids, packing, quality_model, sharding,
    toxicity, vector_duplicates,
)
from pedalgrid.llm.common import held_out, read

#: Scores from which a document counts as toxic, and as good.
TOXIC, GOOD = 0.7, 0.5


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 1024 tokens."""
    return packing.pack_documents(read(spark, tables_dir, "documents"))


def packed_id_matrices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as binary id matrices with segment lengths and position resets."""
    return packed_ids.pack_ids(read(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources by weight takes."""
    return mixing.mix_sources(read(spark, tables_dir, "documents"))


def compression_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and compression verdict of every document."""
    return compression_rules.compression_quality(read(spark, tables_dir, "documents"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 40 shards of near-equal size."""
    placed, _ = sharding.place_records(read(spark, tables_dir, "documents"), shards=40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", "map_version")


def _classified(spark: SparkSession, tables_dir: str, model, threshold: float) -> DataFrame:
    score = F.col("score")
    return labelled.scored(read(spark, tables_dir, "documents"), model).select(
        "doc_id", held_out().alias("held_out"), score, (score >= threshold).cast("int").alias("predicted"))


def toxicity_model(spark: SparkSession, tables_dir: str) -> toxicity.ToxicityModel:
    labels = read(spark, tables_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    return toxicity.fit_toxicity(read(spark, tables_dir, "documents"), labels)


def quality_model_of(spark: SparkSession, tables_dir: str) -> quality_model.QualityModel:
    labels = read(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return quality_model.fit_quality(read(spark, tables_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic every document is, by a model learned from the labels that aren't held out."""
    return _classified(spark, tables_dir, toxicity_model(spark, tables_dir), TOXIC)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How good every document is, by a model learned from the labels that aren't held out."""
    return _classified(spark, tables_dir, quality_model_of(spark, tables_dir), GOOD)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are near copies of each other, by their pairs of words."""
    return near_duplicates.near_duplicates(read(spark, tables_dir, "documents"), size=2)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five greatest inner products of every fiftieth vector with all others."""
    return inner_products.greatest_products(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence that every document announces, if any."""
    docs = read(spark, tables_dir, "documents")
    return licenses.find_licenses(docs, licenses.train_licenses(spark, docs))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that share the most telling words with each benchmark item."""
    return lexical_search.rank_documents(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def vector_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which vectors with one label are near copies of each other."""
    return vector_duplicates.vector_duplicates(read(spark, tables_dir, "embeddings"))
