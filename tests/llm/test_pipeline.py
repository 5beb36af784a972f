"""All stages from documents to packed windows, on a small table made up for the test."""

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from creatorlens.session import materialize

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, _id string, slot string"


def _write(spark, folder, rows, labels):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_stages_keep_clean_documents_whole(spark, tmp_path):
    rng = np.random.default_rng(8)
    plain = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)]
    texts = [" ".join(rng.choice(plain, 60)) for _ in range(300)]
    toxic = set(range(0, 300, 3))
    for i in toxic:
        texts[i] += " nastyword vileword" * 8  # stands for abuse
    texts += [texts[1], texts[2] + " end", texts[4] + " password = hunter2222", None, ""]  # copies and a made-up secret
    texts[4] = " ".join(rng.choice(plain, 60))
    rows = [(i, ("a", "b", None)[i % 3 if i % 7 else 0], None, len(t or ""), t, "x", None) for i, t in enumerate(texts)]
    rows.append(rows[5])
    _write(spark, str(tmp_path), rows, [(i, int(i not in toxic), int(i in toxic)) for i in range(300)])

    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        given, docs = docs.columns, materialize(stage(spark, docs, str(tmp_path)), "stage")
        if name != "packing":
            assert docs.columns == given
            kept[name] = sorted((r["doc_id"], r["text"]) for r in docs.where("text <> ''").collect())

    clean = [i for i in range(303) if i not in toxic]
    assert [i for i, _ in kept["toxicity"]] == sorted([*clean, 5])
    assert [i for i, _ in kept["near duplicates"]] == [i for i in clean if i not in (300, 301)]
    masked = dict(kept["secrets"])
    assert masked[302].endswith("password = [removed]") and len(masked) == len(kept["near duplicates"])
    assert {i for i, _ in kept["mixing"]} <= set(masked) and all(masked[i] == text for i, text in kept["mixing"])
    assert 1.4 < len(kept["mixing"]) / len(masked) < 1.6

    times = {i: sum(1 for j, _ in kept["mixing"] if i == j) for i, _ in kept["mixing"]}
    whole = docs.groupBy("doc_id").agg(F.sum("length").alias("got"), F.first("doc_tokens").alias("tokens")).collect()
    assert {r["doc_id"]: r["got"] / r["tokens"] for r in whole} == times


def test_empty_tables_pass_every_stage(spark, tmp_path):
    _write(spark, str(tmp_path), [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
