# The credential is made up for the test.
import corpus_pipeline
from corpora import documents, sentence


def test_stages_in_order(spark, scratch):
    import random

    rng = random.Random(4)
    item = " ".join(sentence(rng, 20, 90))
    words = ["".join(rng.choices("aeioustrn", k=4)) for _ in range(300)]
    plain = [" ".join(rng.choices(words, k=60)) for _ in range(30)]
    texts = [*plain, plain[3], plain[4] + " more", "12 34", None, f"{plain[0][:100]} {item}", 'key token = "abcdefgh12345678" end']
    docs = documents(spark, texts)
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    stage_docs = docs
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage_docs = stage(spark, stage_docs, scratch)
        assert stage_docs.columns == docs.columns
        kept.append(sorted(row.doc_id for row in stage_docs.collect()))
    everyone = set(range(len(texts)))
    assert [everyone - set(ids) for ids in kept] == [{32, 33}, {30, 31, 32, 33}, {30, 31, 32, 33, 34}, {30, 31, 32, 33, 34}]
    masked = stage_docs.where("doc_id = 35").first()
    assert masked.text == "key [SECRET]\" end" and masked.n_chars == len(masked.text)
    rows = corpus_pipeline.run(spark, scratch).collect()
    assert sorted(row.doc_id for row in rows) == kept[-1]
    assert all(row.intact and len(row.token_ids) for row in rows)


def test_clashing_columns_and_an_empty_table(spark, scratch):
    # Names that the stages use for columns of their own.
    names = ("score", "Lang_Pred", "count", "hash", "share", "cluster", "kept", "spans", "item_id", "token_ids", "decoded")
    docs = documents(spark, ["some words of a text", "other words in a text", None], **dict.fromkeys(names, "x"))
    items = spark.createDataFrame([(1, "nothing of all this")], "item_id long, text string")
    for name, rows in (("some", docs), ("none", docs.limit(0))):
        rows.write.parquet(f"{scratch}/{name}/documents.parquet")
        items.write.parquet(f"{scratch}/{name}/benchmark.parquet")
        stage_docs = rows
        for _, stage in corpus_pipeline.STAGES[:-1]:
            stage_docs = stage(spark, stage_docs, scratch + "/" + name)
            assert stage_docs.columns == docs.columns
        assert corpus_pipeline.run(spark, f"{scratch}/{name}").count() == (2 if name == "some" else 0)
