import random

import corpus_pipeline

WORDS = ("river winter garden letter mountain engine window market paper silver forest teacher bridge music summer "
         "harbour candle story village doctor island morning kitchen planet season").split()


def documents():
    """Made-up documents: prose, noise that the labels reject, a copy, a leaked item, and texts that are null or empty."""
    rnd = random.Random(5)
    prose = lambda: " ".join(f"The {' '.join(rnd.choice(WORDS) for _ in range(9))} was here.".capitalize() for _ in range(8))
    good = [prose() for _ in range(60)]
    noise = [" ".join("".join(rnd.choice("#$%&*=~0123") for _ in range(12)) for _ in range(40)) for _ in range(60)]
    question = " ".join(rnd.choice(WORDS) for _ in range(30))
    rows = [(i, t, 1) for i, t in enumerate(good)] + [(100 + i, t, 0) for i, t in enumerate(noise)]
    rows += [(200, good[0], 1), (201, f"{good[1]} {question}", 1), (202, None, None), (203, "", None)]
    return rows, question


def written(spark, folder, rows, question):
    docs = [(i, t, "en", "web", len(t or ""), 7, "clash") for i, t, _ in rows]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long, start long, "
                          "sequence_id string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, q) for i, _, q in rows if q is not None], "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet")
    spark.createDataFrame([(1, question)] if question else [], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet")


def test_each_stage_takes_effect(spark, scratch_dir):
    rows, question = documents()
    written(spark, scratch_dir, rows, question)
    pieces = corpus_pipeline.run(spark, scratch_dir).collect()
    kept = {p.doc_id for p in pieces}
    assert kept - {202, 203} == set(range(60))  # no noise, no copy, no leak
    for doc in kept:
        parts = sorted((p.start, p.length) for p in pieces if p.doc_id == doc)
        assert [s for s, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]


def test_empty_tables(spark, scratch_dir):
    written(spark, scratch_dir, [], None)
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
