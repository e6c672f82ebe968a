"""The whole way from documents to a training mix, on documents made up for the test."""

import numpy as np

import corpus_pipeline
from fxloom.sources.tables import new_work_dir


def prose(seed, n):
    draw = np.random.default_rng(seed)
    return " ".join(f"w{draw.integers(4000)}" + ("." if i % 9 == 8 else "") for i in range(n))


def test_stages_drop_what_they_should_and_keep_the_rest(spark):
    folder, question, passage = new_work_dir(spark, "test-pipeline"), prose(900, 40), prose(901, 70)
    texts = {i: prose(i, 60 + i) for i in range(12)}
    texts |= {20: "buy now " * 200, 21: texts[3], 22: texts[4].replace("w1", "w1", 1) + " end", 23: question + " " + prose(23, 30),
              24: prose(24, 80) + ". " + passage, 25: prose(25, 80) + ". " + passage, 26: None, 27: ""}
    rows = [(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("q1", question)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(12)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        kept.append({r.doc_id: r.text for r in docs.collect()})
    junk, copies, passages, clean = kept
    assert not {20, 26, 27} & set(junk) and set(range(12)) | {21, 22, 23, 24, 25} == set(junk)
    assert set(junk) - set(copies) == {21, 22}
    assert passages[24] == texts[24] and len(passages[25]) < len(texts[25]) - len(passage) / 2
    assert set(passages) - set(clean) == {23} and all(clean[i] == texts[i] for i in range(12))
    mixed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in mixed.select("doc_id").distinct().collect()} <= set(clean) and mixed.count()
