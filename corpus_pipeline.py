"""A training corpus from raw documents, in stages that are each written as a table.

Poor texts go, one text of each group of near copies stays, texts with benchmark passages go, personal data is
masked, and the sources are mixed to their weights.  Each stage takes (spark, docs, data_dir), where docs are
the documents that the stage before kept, and returns documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from encore.llm import decontaminate, jaccard_join, personal_data, quality_model, source_mix
from encore.llm.queries import GOOD, LEAST_P_GOOD, SOURCE_WEIGHTS, document_grades
from encore.llm.tables import sized, staged
from encore.sources.tables import load_table


def good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that probably have the wanted grade; the labelled ones teach the grades."""
    rated = quality_model.graded(docs, document_grades(spark, docs, data_dir), GOOD, name="rating_")
    return rated.where(F.col("rating_.tail") >= LEAST_P_GOOD).drop("rating_")


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest id; a repeated row stays once.

    Documents are told apart by id and text, so different texts stay, also if they have one id or none.
    An id that only one document has stands for it as it is.  Copies mostly have higher ids than what they were made
    from, and the search compares texts with the one of the lowest first.
    """
    shared = docs.where("doc_id >= 0").groupBy("doc_id").count().where("count > 1").select("doc_id", F.lit(True).alias("shared_"))
    below_all_ids = F.xxhash64("doc_id", "text").bitwiseOR(F.lit(-(1 << 63)))
    rows = docs.join(sized(staged(shared, "shared_ids")), "doc_id", "left").withColumn("row_", F.when(
        (F.col("doc_id") >= 0) & F.col("shared_").isNull(), F.col("doc_id")).otherwise(below_all_ids)).drop("shared_")
    groups = staged(jaccard_join.similar_texts(rows, "row_").select("row_", "component_id"), "groups")
    copies = groups.where("component_id != row_")
    members = copies.unionByName(copies.select(F.col("component_id").alias("row_"), "component_id").distinct())
    members = staged(rows.select("row_", "doc_id").distinct().join(members, "row_"), "members")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_")).alias("first")
    kept = members.groupBy("component_id").agg(first).select("first.row_")
    dropped = staged(members.select("row_").join(kept, "row_", "left_anti"), "copies")
    return rows.join(sized(dropped), "row_", "left_anti").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def unseen_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without a passage of a benchmark item."""
    return decontaminate.clean(docs, load_table(spark, data_dir, "benchmark"))


def masked_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with personal data masked, and their number of characters as it is then."""
    masked = personal_data.redacted(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mixed_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as often as their source's weight asks for."""
    return source_mix.mixed(docs, SOURCE_WEIGHTS)


STAGES = [
    ("quality", good_texts),
    ("near_copies", distinct_texts),
    ("benchmark", unseen_texts),
    ("personal_data", masked_texts),
    ("mix", mixed_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data set."""
    docs = load_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name)
    return docs
