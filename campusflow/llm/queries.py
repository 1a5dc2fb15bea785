"""The corpus jobs over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.embedding_dedup import group_similar_vectors
from campusflow.llm.jaccard_join import group_similar
from campusflow.llm.license_scan import scan_licenses
from campusflow.llm.mixing import mix_sources
from campusflow.llm.packing import pack
from campusflow.llm.pii import BASE_KINDS, find_personal_data
from campusflow.llm.quality_classifier import fit_rules, score_quality
from campusflow.llm.quality_rules import rule_report
from campusflow.llm.sharding import assign_shards
from campusflow.llm.substring_dedup import remove_repeated_passages
from campusflow.llm.tables import read_table
from campusflow.llm.vector_codes import compress_vectors, with_label_errors
from campusflow.llm.warc import archive_pages

SHARDS = 40
FOLDS = 5
GOOD_SCORE = 0.3


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and the rule cascade's verdict per document."""
    return rule_report(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' tokens packed into sequences of 2048."""
    return pack(read_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        *[F.size(kind.name).cast("long").alias(f"n_{kind.name}") for kind in BASE_KINDS],
        F.sha2("base_spans", 256).alias("base_sha256"),
        "spans",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score per document, learned from four fifths of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~held_out)
    model = fit_rules(docs, labels.select("doc_id", F.col("quality").alias("label")))
    return score_quality(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of earlier ones."""
    return remove_repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their four-word sequences."""
    return group_similar(read_table(spark, folder, "documents"), words=4, percent=85)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document a mix with weighted sources takes."""
    return mix_sources(read_table(spark, folder, "documents"))


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document under a reproducible shuffle."""
    return assign_shards(read_table(spark, folder, "documents"), SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives and read back."""
    return archive_pages(read_table(spark, folder, "pages"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return group_similar_vectors(read_table(spark, folder, "embeddings"))


def license_places(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in every document, and where."""
    phrases, notices = F.col("phrases"), F.col("notices")

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(phrases["start"]).alias("first_word"),
        F.array_max(phrases["start"]).alias("last_word"),
        joined(phrases["label"]).alias("base_labels"),
        joined(F.concat(phrases["label"], notices["label"])).alias("labels"),
        F.when(F.size(phrases) > 0, 1.0).otherwise(F.coalesce(F.array_max(notices["share"]), F.lit(0.0))).alias("score"),
    )


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as four codebook indexes, with the error that this costs."""
    codes = with_label_errors(compress_vectors(read_table(spark, folder, "embeddings")))
    return codes.select("vec_id", "code", "error", "label_error", "codebooks_sha256")
