"""All stages in a row, on a small table with columns named like those that stages use inside."""
import random

from pyspark.sql import functions as F

import corpus_pipeline

CLASHING = ["row", "key", "own", "document", "values", "words", "component", "position", "_row", "_found", "_values", "_doc_id", "_text"]


def test_each_stage_takes_away_what_it_should(spark, tmp_dir):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefghijklmnoprstuvw", k=rng.randrange(3, 9))) for _ in range(3000)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    item, copied, key = prose(30), prose(80), "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"  # made up, not a real key
    texts = {i: prose(60) for i in range(40)} | {
        100: copied, 101: copied, 102: copied + " more", 110: f"{prose(30)} {item} {prose(30)}", 120: f"{prose(30)} api_key = \"{key}\" {prose(30)}",
        130: "spam spam spam spam spam " * 30, 131: None, 132: "", 140: prose(9000)}
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long")
    docs = docs.withColumns({c: F.lit("x") for c in CLASHING})
    columns = docs.columns
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    docs.write.parquet(f"{tmp_dir}/documents.parquet")

    kept, left = spark.read.parquet(f"{tmp_dir}/documents.parquet"), []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, kept, tmp_dir).write.parquet(f"{tmp_dir}/{i}")
        kept = spark.read.parquet(f"{tmp_dir}/{i}")
        left.append({r["doc_id"] for r in kept.select("doc_id").collect()})
        if i < 4:
            assert kept.columns == columns
        if i == 3:
            text = kept.where("doc_id = 120").first()["text"]
            assert key not in text and text.split()[:30] == texts[120].split()[:30]
    assert left[0] == set(texts) - {130, 131, 132}
    assert left[1] == left[0] - {101, 102} and left[2] == left[1] - {110} and left[3] == left[4] == left[2]
    assert corpus_pipeline.run(spark, tmp_dir).count() == kept.count()


def test_empty_documents(spark, tmp_dir):
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, tmp_dir)
    assert docs.count() == 0
