"""The corpus pipeline on a few made-up documents."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.test_operators import prose


def test_stages_keep_what_they_should(spark, scratch):
    leak, shared = prose(900, 30), prose(901, 60)
    texts = {1: prose(1, 300), 2: "too short", 3: f"{prose(3, 100)} {leak}", 4: f"{prose(4, 200)} {shared}",
             5: f"{shared} {prose(5, 200)}", 6: prose(1, 300), 7: None, 8: prose(8, 200)}
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in texts.items()], columns).write.parquet(
        f"{scratch}/documents.parquet")
    spark.createDataFrame([(0, leak)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    left, docs = {}, spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left[name] = {r.doc_id: r for r in docs.collect()}
    assert left["quality rules"].keys() == {1, 3, 4, 5, 6, 8}
    assert left["near duplicates"].keys() == {1, 3, 4, 5, 8}
    cut = left["repeated passages"]
    assert cut[5].text == prose(5, 200) and cut[5].n_chars == len(cut[5].text)
    assert cut[4].text == texts[4]
    assert left["benchmark leaks"].keys() == {1, 4, 5, 8}
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch).where("n_tokens > 0").collect()} == {1, 4, 5, 8}


def test_rows_without_an_id_or_with_a_repeated_one(spark, scratch):
    """Every row is judged; one of each group stays; what is cut empty goes; empty tables pass through."""
    leak, passage = prose(900, 30), prose(901, 120)
    rows = [(None, "too short"), (None, prose(1, 200)), (2, prose(1, 200)), (2, prose(1, 200)), (None, prose(3, 200)),
            (None, prose(3, 200)), (None, f"{prose(4, 100)} {leak}"), (5, f"{prose(5, 200)} {passage}"), (6, passage)]
    columns = "doc_id long, text string"
    spark.createDataFrame([(0, leak)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    for name, documents, expected in (("some", rows, [(2, prose(1, 200)), (5, rows[7][1]), (None, prose(3, 200))]), ("none", [], [])):
        spark.createDataFrame(documents, columns).write.parquet(f"{scratch}/{name}-0")
        for k, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
            stage(spark, spark.read.parquet(f"{scratch}/{name}-{k}"), scratch).write.parquet(f"{scratch}/{name}-{k + 1}")
        left = spark.read.parquet(f"{scratch}/{name}-4")
        assert sorted(map(tuple, left.collect()), key=str) == expected
        assert corpus_pipeline.encode_documents(spark, left, scratch).count() == len(expected)
