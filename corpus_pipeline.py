"""Prepare a table of documents for training, stage by stage.

Each stage is a function of (spark, docs, folder): ``docs`` are the documents
that the stage before kept, ``folder`` holds the tables that stages look things
up in. Every result is written to the shared folder and read again, so a stage
starts from files and not from the work of all stages before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanstat.llm import bpe, decontamination, pii, quality_rules, simhash
from spanstat.llm.queries import tokenizer_file
from spanstat.llm.tables import read_table, saved


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_rules.keep_good(docs, read_table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark question."""
    return decontamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind."""
    return pii.redacted(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Turn texts into token ids: the columns of the documents, ids and n_tokens."""
    ids = bpe.token_ids(F.col("text"), spark, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return docs.withColumn("ids", ids).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_items),
    ("personal data", redact_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
