"""From raw documents to token ids: each stage works on what the one before it kept.

Run with ``run(spark, tables_dir)``.  Every stage is written as Parquet and
read again, so a failure repeats one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import byte_bpe, decontamination, ngram_join, personal_data, quality
from sluice.llm.tables import read_table, tokenizer_file
from sluice.session import new_run_folder

# Documents that score below this are more likely bad than good.
GOOD_FROM = 0.5


def _with_text(docs: DataFrame, text) -> DataFrame:
    """``docs`` with new texts and their lengths."""
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("bigint"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the compression classifier takes for bad text; null texts score as empty and stay."""
    model = quality.fit(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(quality.score(F.col("text"), model) >= GOOD_FROM)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document of smallest id of each group of near duplicates.

    Documents without words or id have no duplicates.  Of rows that share an
    id, one stays.
    """
    found = ngram_join.similar_documents(docs)
    ids = found.groupBy("doc_id").agg(F.min("component_id").alias("first"), F.count("*").alias("rows"))
    once = docs.join(ids.where("first != doc_id or rows > 1").select("doc_id"), "doc_id", "left_anti")
    repeated = docs.join(ids.where("first = doc_id and rows > 1").select("doc_id"), "doc_id", "left_semi")
    return once.unionByName(repeated.dropDuplicates(["doc_id"])).select(docs.columns)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that benchmark items also hold out of the texts."""
    hits = decontamination.find(F.col("text"), read_table(spark, tables_dir, "benchmark"))
    found = docs.withColumn("__hits", hits)
    return _with_text(found, decontamination.cut(F.col("text"), F.col("__hits.spans"))).select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put a tag such as <EMAIL> in the place of personal data."""
    found = personal_data.find(docs, spans="__spans")
    return _with_text(found, personal_data.mask(F.col("text"), F.col("__spans"))).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text again."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    text = F.coalesce(F.col("text"), F.lit(""))
    encoded = docs.select("doc_id", "lang", "source", text.alias("text"), byte_bpe.encode(text, ranks).alias("ids"))
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        "ids",
        F.size("ids").cast("bigint").alias("n_tokens"),
        (byte_bpe.decode(F.col("ids"), ranks) == F.col("text")).alias("lossless"),
    )


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark passages", cut_benchmark_passages),
    ("personal data", mask_personal_data),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result."""
    folder = new_run_folder(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
