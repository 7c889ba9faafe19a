import os
import uuid

from tessera.plans import text


def test_text_counts_example(spark):
    docs = spark.createDataFrame([("x  y x \nab a",), (None,)], "text string")
    words = {r.word: r.n for r in text.word_count(docs).collect()}
    assert words == {"x": 2, "": 1, "y": 1, "ab": 1, "a": 1}
    chars = {r.ch: r.n for r in text.char_count(
        spark.createDataFrame([("ab a",)], "text string")).collect()}
    assert chars == {"a": 2, "b": 1, " ": 1}
    routed = {r.word: r.shard for r in text.word_count_routed(spark.createDataFrame(
        [("jam kit Ant",)], "text string")).collect()}
    assert routed == {"jam": 0, "kit": 1, "Ant": 1}
