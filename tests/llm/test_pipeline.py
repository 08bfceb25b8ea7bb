"""The whole corpus pipeline over a small corpus with planted rows."""

import corpus_pipeline
from pyspark.sql import functions as F

from sluice.llm.tables import read_table


def test_copies_passages_and_addresses_go_and_ids_decode(spark, tables_dir, workdir, monkeypatch):
    source = tables_dir.replace("sf0.01", "sf0.001")
    docs, labels, items = (read_table(spark, source, name) for name in ("documents", "labels", "benchmark"))
    good = docs.join(labels.where("quality = 1").select("doc_id"), "doc_id").where("length(text) > 1000")
    clean = good.orderBy("doc_id").first().text
    passage = items.orderBy(F.length("text").desc()).first().text
    # Made up: an exact copy, a copy with one more word, a test item and an address, each in a clean text.
    planted = {
        10_000_001: clean,
        10_000_002: f"{clean} again",
        10_000_003: f"{clean[::-1]}\n{passage}\n{clean[::-1]}",
        10_000_004: None,
    }
    rows = spark.createDataFrame(list(planted.items()), "doc_id bigint, text string")
    address = good.orderBy(F.desc("doc_id")).limit(1).select(F.concat("text", F.lit(" Write to jo@mail.example now. ")).alias("text"))
    rows = rows.unionByName(address.select(F.lit(10_000_005).cast("bigint").alias("doc_id"), "text"))
    whole = docs.unionByName(rows, allowMissingColumns=True)
    whole.write.parquet(f"{workdir}/documents.parquet")
    labels.write.parquet(f"{workdir}/labels.parquet")
    items.write.parquet(f"{workdir}/benchmark.parquet")
    monkeypatch.setattr(corpus_pipeline, "GOOD_FROM", 0.0)

    cut = corpus_pipeline.cut_benchmark_passages(spark, whole, workdir).where("doc_id = 10000003").first()
    assert passage not in cut.text and cut.text.startswith(clean[::-1][:100]) and cut.n_chars == len(cut.text)
    masked = corpus_pipeline.mask_personal_data(spark, whole, workdir).where("doc_id = 10000005").first()
    assert masked.text.endswith(" Write to <EMAIL> now. ")
    kept = {row.doc_id: row for row in corpus_pipeline.run(spark, workdir).collect()}
    assert all(row.lossless and row.n_tokens == len(row.ids) for row in kept.values())
    assert not kept.keys() & {10_000_001, 10_000_002} and 10_000_003 in kept and kept[10_000_004].n_tokens == 0
