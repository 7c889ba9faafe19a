import random
import re
from collections import Counter
from zlib import crc32

import pytest

from tessera.llm import spelling

SCHEMA = "doc_id long, text string, word string, n long, box int"


def one_letter_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def by_brute_force(rows):
    n = Counter()
    for doc, text, *_ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = crc32(f"{'' if doc is None else doc}:{word}".encode())
            if h % 97 == 0:
                word = word[:h % len(word)] + word[h % len(word) + 1:]
            n[word] += 1
    n = {w: c for w, c in n.items() if len(w) >= 5 and c >= 3}
    # Words one letter apart share a text with one letter masked or deleted.
    masks, near, form = {}, {w: set() for w in n}, {}
    for w in n:
        for i in range(len(w) + 1):
            for mask in {w[:i] + "*" + w[i + 1:], w[:i] + "*" + w[i:]}:
                masks.setdefault(mask, set()).add(w)
    for group in masks.values():
        for w in group:
            near[w] |= {o for o in group if one_letter_apart(w, o)}
    for w in n:
        best = min(near[w], key=lambda o: (-n[o], o), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None
    def root(w):
        return w if form[w] is None else root(form[w])
    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


@pytest.fixture(scope="module")
def rows():
    """Made-up words with letters dropped, added, swapped and replaced, in texts with nulls and repeated rows."""
    rnd = random.Random(2)
    words = ["".join(rnd.choice("aabcdeéÿ") for _ in range(rnd.choice([4, 5, 6, 9, 17, 25]))) for _ in range(60)]
    for w in words[:50]:
        i = rnd.randrange(len(w))
        words += [w[:i] + w[i + 1:], w[:i] + "b" + w[i:], w[:i] + "f" + w[i + 1:], w[::-1]]
    texts = [(i, rnd.choice([" ", ", ", "1", "ž"]).join(rnd.choice([w, w.title()]) for w in
                                                        rnd.choices(words, [1 / (k % 60 + 1) for k in range(len(words))], k=40))) for i in range(150)]
    return [(*r, "clash", 1, 2) for r in [*texts, texts[0], (None, texts[1][1]), (5, None), (6, ""), (7, "mmmmmm " * 5),
                                        (8, "hijklm " * 3 + "hijkln " * 7 + "hijkon " * 15)]]


def test_variants_equal_brute_force(spark, rows, monkeypatch):
    for name, small in (("TASK_WORDS", 40), ("LEAF_WORDS", 2), ("COUNTED_BYTES", 5000)):
        monkeypatch.setattr(spelling, name, small)
    got = [tuple(r) for r in spelling.variants(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()]
    want = by_brute_force(rows)
    assert len(got) == len(set(got)) and set(got) == want
    assert len({r[2] for r in want}) < len(want) and any(r[2] != r[1] for r in want if r[1])


def test_empty_table(spark):
    assert spelling.variants(spark.createDataFrame([], SCHEMA)).count() == 0


def test_variants_of_the_whole_table(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    got = [tuple(r) for r in spelling.run_spelling_variants(spark, sf001).collect()]
    assert len(got) == len(set(got)) and set(got) == by_brute_force(docs)
