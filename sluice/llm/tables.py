"""The corpus operators over whole tables, each a function of (spark, tables_dir).

``tables_dir`` holds ``documents``, ``labels``, ``benchmark``, ``embeddings``
and ``conversations`` as ``<table>.parquet``.  The operators return texts,
spans and files; the results here are digests of those, small enough to keep
and compare between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import (
    byte_bpe,
    chat,
    decontamination,
    importance,
    licenses,
    ngram_join,
    personal_data,
    quality,
    repeated_text,
    sentence_pieces,
    source_audit,
    token_shards,
    vector_search,
)
from sluice.session import new_run_folder


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _text(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of each document's ids and of the text decoded from them."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", _text().alias("text"))
    ids = docs.select("doc_id", byte_bpe.encode(F.col("text"), ranks).alias("ids"))
    both = ids.select("doc_id", "ids", byte_bpe.decode(F.col("ids"), ranks).alias("decoded"))
    return both.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_shard_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token shards, read them back and digest each document's ids."""
    folder = new_run_folder(spark, "token-shards")
    docs = read_table(spark, tables_dir, "documents")
    token_shards.write(docs, folder, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    shards = token_shards.read_shards(spark, folder)
    digests = token_shards.read_documents(shards).select(
        "doc_id", "part", "shard", "offset", "n_tokens", F.crc32("tokens").alias("ids_crc32")
    )
    starts = token_shards.shard_starts(shards)
    return digests.join(starts, ["part", "shard"]).select(
        "doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"
    )


HELD_OUT = "crc32(cast(doc_id as string)) % 4 = 2"
GOOD_FROM = 0.7


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of each document by the compression classifier.

    A quarter of the documents, by a checksum of their id, is held out of the
    fit, so that accuracy can be measured on it.
    """
    docs = read_table(spark, tables_dir, "documents")
    model = quality.fit(docs, read_table(spark, tables_dir, "labels").where(f"not ({HELD_OUT})"))
    scored = docs.select(
        "doc_id", F.expr(HELD_OUT).alias("held_out"), quality.score(F.col("text"), model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


BASE_KINDS = ("email", "ip", "card", "phone")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data per document: counts and positions as ``kind:start:end``."""
    found = personal_data.find(read_table(spark, tables_dir, "documents").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))),
            ",",
        )

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *(F.size(of(kind)).cast("bigint").alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(listed(of(*BASE_KINDS)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations of (conv_id, turn, role, text) and digest what is read back from the output."""
    messages = conversations.select("conv_id", "turn", "role", chat.text_part(F.col("text")).alias("parts"))
    out = chat.format_conversations(messages).select(
        "conv_id", chat.joined(F.col("segments")).alias("text"), chat.learned_text(F.col("segments")).alias("learned")
    )
    turns = out.withColumn("turns", chat.read_turns(F.col("text")))
    told = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return turns.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(told, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("text").cast("bigint").alias("formatted_chars"),
    )


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that stand inside a benchmark phrase, and the items met."""
    docs = read_table(spark, tables_dir, "documents")
    hits = decontamination.find(F.col("text"), read_table(spark, tables_dir, "benchmark"))
    return docs.select("doc_id", hits.alias("hits")).select(
        "doc_id",
        "hits.n_words",
        "hits.n_hit",
        F.size("hits.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"),
        (F.col("hits.n_hit") > 0).alias("contaminated"),
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five embeddings of highest inner product for every fiftieth one, on components in steps of 1/256."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    whole = F.when(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), steps)
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", whole.alias("vector"))
    return vector_search.top_k(vectors.where("vec_id % 50 = 0"), vectors)


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingle count of each document and the smallest id among its near duplicates."""
    return ngram_join.similar_documents(read_table(spark, tables_dir, "documents"))


def repeated_text_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the bytes removed as long repeats, and a digest of what stays."""
    kept = repeated_text.remove_repeats(read_table(spark, tables_dir, "documents"))
    return kept.select(
        "doc_id",
        "n_bytes",
        repeated_text.removed(F.col("spans")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in each document, with how much of each notice was found."""
    found = licenses.find(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.size("licenses").alias("n_licenses"), "licenses")


def target_resampling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's weight towards the benchmark's wording, and its rank among the drawn twentieth."""
    docs, target = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return importance.rank_documents(docs, target)


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each source's wording is from the other sources of its language, and the terms that mark it."""
    return source_audit.audit(read_table(spark, tables_dir, "documents"))


def sentence_piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of each document's SentencePiece ids, end id included, and of the text decoded from them."""
    model = tokenizer_file("piece_bpe_32k.model")
    docs = read_table(spark, tables_dir, "documents")
    ids = docs.select("doc_id", sentence_pieces.encode(F.col("text"), model, end=True).alias("ids"))
    both = ids.select("doc_id", "ids", sentence_pieces.decode(F.col("ids"), model).alias("decoded"))
    return both.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
