"""The corpus jobs over a data set's stored tables: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from encore.llm import decontaminate, jaccard_join, katz_model, license_scan, main_text, passage_dedup, personal_data, quality_model, quality_rules, ranked_search, source_mix, url_filter, whitening
from encore.llm.tables import staged
from encore.llm.text_columns import word_count
from encore.sources.tables import load_table

# Documents stay if they probably reach this grade: good text that is not toxic.
GOOD, LEAST_P_GOOD = 2, 0.5
# The longest rule that fits an address decides it.
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
SOURCE_WEIGHTS = [5, 2, 1]
LEAST_WORDS, MOST_REPEATED_PERCENT = 10, 20


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's component of near copies: those that share four fifths of their word shingles."""
    return jaccard_join.similar_texts(load_table(spark, data_dir, "documents"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words repeat ten-word passages of benchmark items, and whose."""
    found = decontaminate.matches(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item"].cast("string"))))
    return found.select("doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of fifty words or more that documents share with earlier ones, up to a few changed words."""
    return passage_dedup.repeated_passages(load_table(spark, data_dir, "documents"))


def graded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's expected grade, learnt from the labelled ones, and whether its quality is good enough to keep."""
    documents = load_table(spark, data_dir, "documents")
    rated = quality_model.graded(documents.select("doc_id", "text"), document_grades(spark, documents, data_dir), GOOD)
    return rated.select("doc_id", F.col("rating.expected").alias("expected_grade"), F.col("rating.tail").alias("p_good"),
                        (F.col("rating.tail") >= LEAST_P_GOOD).alias("kept"))


def document_grades(spark: SparkSession, documents: DataFrame, data_dir: str) -> quality_model.GradeModel:
    labels = load_table(spark, data_dir, "labels")
    grades = labels.select("doc_id", quality_model.grade_of(F.col("quality"), F.col("toxic")).alias("grade"))
    return quality_model.fit(documents, grades)


def filtered_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's address, by the longest rule that fits or else by its letters."""
    pages = url_filter.filtered(load_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES)
    return pages.select("page_id", *[f"filter.{c}" for c in ("host", "path", "rule", "verdict", "p_block")])


def source_mix_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes, so that each source comes near its target."""
    documents = load_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    rates = source_mix.source_rates(documents, SOURCE_WEIGHTS)
    rows = source_mix.with_copies(documents, rates).withColumn("size", word_count(F.col("text")))
    return rows.select("doc_id", "size", "mix.source_size", "mix.target", (F.col("size") * F.col("mix.copies")).alias("taken"))


def rule_checked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality measures, and whether it passes the fixed limits and the proven cutoffs of its language."""
    documents = load_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    rows = staged(quality_rules.measured(documents).drop("text"), "measures")
    good = rows.join(load_table(spark, data_dir, "labels").where("quality = 1").select("doc_id"), "doc_id", "left_semi")
    rows = quality_rules.judged(rows, quality_rules.cutoffs(good))
    failed = (F.col("m.n_words") < LEAST_WORDS) | (100 * F.col("m.n_repeat_words") > MOST_REPEATED_PERCENT * F.col("m.n_words"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return rows.select("doc_id", *[f"m.{c}" for c in names], failed.alias("base_failed"), (~failed & F.col("passed")).alias("kept"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's personal data: counts by kind of what fixed patterns find, and the places of all of it."""
    rows = personal_data.with_spans(load_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
    listed = lambda spans: F.array_join(F.transform(spans, lambda m: F.concat_ws(":", m["kind"], m["start"], m["end"])), ",")
    count = lambda kind: F.size(F.filter("pii.fixed", lambda m: m["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return rows.select("doc_id", *map(count, personal_data.KINDS), F.sha2(listed("pii.fixed"), 256).alias("base_sha256"),
                       listed(personal_data.in_order(F.concat("pii.fixed", "pii.learnt"))).alias("spans"))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability under a language model of six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return katz_model.scored(load_table(spark, data_dir, "documents"), held_out)


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its family."""
    return license_scan.licences(load_table(spark, data_dir, "documents"))


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that rank highest for the words of each benchmark item."""
    index = ranked_search.indexed(load_table(spark, data_dir, "documents"))
    return ranked_search.ranked(index, load_table(spark, data_dir, "benchmark"), 10)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = load_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return main_text.with_main_text(pages, name="text").select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding on the four strongest directions of all, with how well these describe the table.

    ``deviation`` is null where it exceeds a long.
    """
    rows = whitening.whitened(load_table(spark, data_dir, "embeddings").select("vec_id", "embedding"), components=4)
    each = rows.select("vec_id", "white", F.posexplode("white.values").alias("at", "whitened"))
    return each.select("vec_id", (F.col("at") + 1).alias("component"), "white.n", F.expr("try_cast(white.deviation AS long)").alias("deviation"),
                       "whitened", F.get("white.explained", "at").alias("explained"), "white.identity_error")
