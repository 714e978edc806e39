"""All pipeline stages over a small made-up corpus with a known result."""

import random

import corpus_pipeline


def test_stages_drop_mask_and_keep_as_stated(spark, workdir):
    rng = random.Random(8)
    words = [f"word{i}" for i in range(400)]

    def prose(n=60):
        return " ".join(rng.choices(words, k=n))

    rude = [prose(20) + " awful nasty vile " * 6 + prose(20) for _ in range(40)]
    clean = [prose() for _ in range(120)]
    rows = [(i, t) for i, t in enumerate(rude)] + [(100 + i, t) for i, t in enumerate(clean)]
    twin, lone, mail = prose(), prose(), prose()
    rows += [(500, twin), (500, twin), (501, twin), (None, lone), (None, lone), (502, f"{mail} write to ann@example.com"), (503, None), (504, "")]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, _id string, n_chars long")
    docs.write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([(i, int(i < 100)) for i, _ in rows[:160]], "doc_id long, toxic int").write.parquet(f"{workdir}/labels.parquet")

    kept = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, workdir)
        assert docs.columns == ["doc_id", "text", "_id", "n_chars"]
        docs.write.parquet(f"{workdir}/{name}")
        docs = spark.read.parquet(f"{workdir}/{name}")
        kept[name] = sorted((r.doc_id or 0, r.text) for r in docs.where("text <> ''").collect())
    assert [i for i, _ in kept["toxicity"]] == sorted([0, 0, *range(100, 220), 500, 500, 501, 502])
    # Equal rows are one document to line dedup, so they keep their text until one row of each group stays.
    assert kept["simhash_near_dedup"] == sorted([(0, lone), (500, twin), (502, f"{mail} write to ann@example.com"), *rows[40:160]])
    assert (502, f"{mail} write to <email>") in kept["personal_data"] and len(kept["personal_data"]) == 123
    packed = corpus_pipeline.STAGES[4][1](spark, docs, workdir).where("length > 0")
    assert packed.select("doc_id").distinct().count() == 123
    assert packed.where("batch is null or place is null").count() == 0
