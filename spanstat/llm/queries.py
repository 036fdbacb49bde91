"""The text operators applied to whole tables of a folder.

Every function takes (spark, folder of Parquet tables) and returns one row per
row of the table it names, unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanstat.llm import (
    bpe,
    collocations,
    decontamination,
    language_id,
    nearest,
    pii,
    quality_classifier,
    quality_rules,
    sharding,
    simhash,
    site_style_tree,
    wavelet,
    whitening,
)
from spanstat.llm.tables import read_table
from spanstat.workspace import job_folder


def tokenizer_file(name: str) -> str:
    """A vocabulary file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token shards and read back where each one lies.

    doc_id, start, n_tokens and ids_crc32; ids end with token 2.
    """
    path = job_folder(spark, "token-shards")
    wavelet.write_shards(read_table(spark, folder, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return wavelet.document_index(spark, path)


def documents_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each document and whether the quality rules keep it."""
    return quality_rules.judged(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def documents_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def documents_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of each document's ids and of the decoded bytes."""
    docs = read_table(spark, folder, "documents")
    digests = bpe.round_trip(F.col("text"), spark, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return docs.select("doc_id", digests.alias("d")).select(
        "doc_id", "d.n_tokens", "d.ids_sha256", "d.decoded_sha256")


def documents_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of near equal bytes, with each document's place in its shard."""
    placed = sharding.shard_documents(read_table(spark, folder, "documents"), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def documents_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark questions found in documents: one row per document and question."""
    found = decontamination.contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "item_id", "coverage", "consistency")


def documents_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    found = pii.found_spans(read_table(spark, folder, "documents"))
    counts = [F.expr(f"bigint(size(filter(base, s -> s.kind = '{k}')))").alias(f"n_{k}") for k in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(pii.digest(F.col("base")), 256).alias("base_sha256"),
                        pii.digest(F.col("spans")).alias("spans"))


def documents_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, by a model that never saw the held-out quarter."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(True))
    model = quality_classifier.train(docs, labels.where(~held_out))
    return quality_classifier.scored(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def pages_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each web page and its length in code points."""
    return site_style_tree.extracted(read_table(spark, folder, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))


def pages_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each web page; the text model learns from documents."""
    model = language_id.train(read_table(spark, folder, "documents"))
    return language_id.identified(read_table(spark, folder, "pages"), model)


def embeddings_whitened(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding on the 16 main directions of all embeddings, with variance one."""
    return whitening.whitened(read_table(spark, folder, "embeddings")).withColumn(
        "deviation", F.expr("try_cast(deviation AS bigint)"))


def embeddings_nearest(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings, by inner product, of every fiftieth one."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest.top_inner_products(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def documents_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in the documents."""
    return collocations.collocations(read_table(spark, folder, "documents"))
