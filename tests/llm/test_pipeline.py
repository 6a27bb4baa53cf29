"""The stages of the corpus pipeline over the odd rows of the test data."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_the_columns_and_narrow_the_rows(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns, rows = docs.columns, docs.count()
    for name, apply in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stage(apply(spark, docs, odd))
        assert docs.columns == columns, name
        assert 0 < docs.count() <= rows, name
        rows = docs.count()
    packed = corpus_pipeline.pack_sequences(spark, docs, odd)
    assert packed.select("doc_id").distinct().count() == rows


def test_rows_with_missing_and_repeated_ids(spark, odd):
    # Made-up texts: prose long enough for the rules, with ids missing or used twice.
    source = spark.read.parquet(f"{odd}/documents.parquet")
    prose = source.where("lang = 'en' and n_chars between 1500 and 3000").dropDuplicates(["text"]).orderBy("n_chars").limit(60)
    judged = {r.text for r in corpus_pipeline.keep_regular_wording(spark, prose, odd).collect()}
    assert len(judged) > 30
    poor = "| ".join(["aaa", "bbb"] * 100)
    texts = sorted(judged)[:6]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (7, texts[3]), (8, texts[4]), (None, texts[4] + " more"), (7, poor), (9, None)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], source.schema)
    regular = corpus_pipeline.keep_regular_wording(spark, docs.union(prose), odd)
    kept = regular.where("source = 's'").select("doc_id", "text")
    assert sorted(map(repr, kept.collect())) == sorted(map(repr, docs.where("n_chars > 1000").select("doc_id", "text").collect()))
    left = [(r.doc_id, r.text) for r in corpus_pipeline.keep_one_of_each_group(spark, docs, odd).collect()]
    assert len(left) == 7 and set(left) in ({*rows} - {rows[5]}, {*rows} - {rows[6]})
