"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the stage before kept, and its result is
written and read again before the next one starts. All but the last return the
columns of ``documents``: doc_id, text, lang, source and n_chars.

A document is an id with a text. Rows that repeat both are one document, of which
one row stays; rows that share only the id, or have none, are documents of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.decontamination import cut_spans, find_contamination
from tillroll.llm.near_duplicates import near_duplicate_groups
from tillroll.llm.packing import pack_documents
from tillroll.llm.quality import learn_quality, quality_score
from tillroll.llm.repeated_text import repeated_ranges, text_without
from tillroll.session import scratch_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
QUALITY_THRESHOLD = 0.3


def _with_text(docs: DataFrame, text) -> DataFrame:
    """Documents with another text and its length."""
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = learn_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return docs.where(quality_score(model, "text") >= QUALITY_THRESHOLD).select(*COLUMNS)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates; one without an id only if none has one."""
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        others = near_duplicate_groups(docs).where("doc_id <> component_id").select("doc_id").distinct()
        return docs.join(others, "doc_id", "left_anti").select(*COLUMNS)
    # Ids don't tell these documents apart, so their texts' hashes do.
    docs = docs.withColumn("document", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("hash")))
    others = near_duplicate_groups(docs, "document").where("document <> component_id").select("document").distinct()
    kept = docs.join(others, "document", "left_anti").groupBy("document").agg(F.min(F.struct(*COLUMNS)).alias("row"))
    return kept.select("row.*")


def remove_repeated_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut out long strings that stand in several places; documents stay, even if little is left."""
    found = repeated_ranges(docs, keep=["lang", "source", "n_chars"]).withColumn("text", text_without("text", "ranges"))
    n_chars = F.when(F.col("ranges").isNotNull(), F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return found.withColumn("n_chars", n_chars).select(*COLUMNS)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut out passages of benchmark items."""
    found = find_contamination(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return _with_text(found, cut_spans("text", "contamination.spans"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut the documents into pieces and place them in sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_text", remove_repeated_text),
    ("decontamination", remove_benchmark_passages),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir``; each stage's table stays in the scratch folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
