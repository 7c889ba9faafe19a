import hashlib
import random

import numpy as np
import pytest

from tessera.llm import repeated_text

SCHEMA = "doc_id long, text string, doc long, spans string, trigger long"


def by_brute_force(rows, span):
    """Each row's id and remaining bytes, from a table of all strings of ``span`` bytes."""
    first = {}
    rows = [(-(1 << 63) if d is None else d, (t or "").encode()) for d, t, *_ in rows]
    for doc, text in rows:
        for i in range(len(text) - span + 1):
            first[text[i:i + span]] = min(doc, first.get(text[i:i + span], doc))
    out = []
    for doc, text in rows:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - span + 1):
            if first[text[i:i + span]] < doc:
                gone[i:i + span] = True
        out.append((doc, bytes(np.frombuffer(text, np.uint8)[~gone])))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts that share passages, with rules of dashes, repeated ids and rows, nulls and short texts."""
    rnd = random.Random(1)
    words = ["".join(rnd.choice("abcdeé") for _ in range(rnd.randint(1, 9))) for _ in range(60)]
    said = lambda n: " ".join(rnd.choice(words) for _ in range(n))
    passages, out = [said(rnd.randint(5, 40)) for _ in range(12)], []
    for _ in range(150):
        parts = [rnd.choice([rnd.choice(passages)[rnd.randint(0, 9):], said(rnd.randint(1, 60)),
                             rnd.choice(["-", "ab", "   x"]) * rnd.randint(10, 120)]) for _ in range(rnd.randint(0, 6))]
        out.append((rnd.randint(0, 10**6), " ".join(parts)))
    out += [(None, out[3][1]), (7, None), (8, ""), out[5], (out[6][0], out[7][1]), (9, "x" * 49), (10, "x" * 50), (11, "x" * 51)]
    return [(*r, 1, "clash", 2) for r in out]


@pytest.mark.parametrize("span", [8, 20, 50, 64])
def test_what_is_left_equals_brute_force(spark, rows, span):
    got = repeated_text.without_repeats(spark.createDataFrame(rows, SCHEMA).repartition(3), span).collect()
    assert sorted((-(1 << 63) if r.doc_id is None else r.doc_id, bytes(r.kept)) for r in got) == by_brute_force(rows, span)


def test_parts_of_the_corpus_and_dictionary_do_not_change_the_result(spark, rows, monkeypatch):
    for limit in ("HASHED_BYTES", "PARSED_BYTES", "SORTED_BYTES"):
        monkeypatch.setattr(repeated_text, limit, 3000)
    got = repeated_text.without_repeats(spark.createDataFrame(rows, SCHEMA).repartition(2)).collect()
    assert sorted((-(1 << 63) if r.doc_id is None else r.doc_id, bytes(r.kept)) for r in got) == by_brute_force(rows, 50)


@pytest.mark.parametrize("span", [8, 20, 50])
def test_only_strings_that_stand_again_in_their_group_are_ranked(span):
    rnd = random.Random(2)
    passages = ["".join(rnd.choice("ab") for _ in range(70)).encode() for _ in range(3)]  # made up
    data = b"".join(rnd.choice(passages)[rnd.randint(0, 9):] + bytes([rnd.randint(97, 122)]) for _ in range(40))
    starts = np.arange(len(data) - span + 1)
    group = starts // 300
    strings = [(int(g), data[s:s + span]) for s, g in zip(starts, group)]
    again = sorted(s for s in strings if strings.count(s) > 1)
    left, rank = repeated_text.repeated(data, starts, group, span)
    assert 0 < len(again) < len(strings)
    assert [strings[i] for i in left[np.argsort(rank, kind="stable")]] == again
    assert len(set(rank.tolist())) == len(set(again))


def test_removed_runs_and_empty_table(spark):
    line = "this line of more than fifty bytes stands in both documents"
    docs = spark.createDataFrame([(1, line, 0, "", 0), (2, f"New: {line}!", 0, "", 0)], SCHEMA)
    got = {r.doc_id: r for r in repeated_text.without_repeats(docs).collect()}
    assert got[1].removed == [] and got[1].kept == line.encode()
    assert [tuple(s) for s in got[2].removed] == [(5, 5 + len(line))] and got[2].kept == b"New: !"
    assert repeated_text.without_repeats(docs.limit(0)).count() == 0


def test_digest_of_the_whole_table(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    left = {d: (len(t), hashlib.sha256(t).hexdigest()) for d, t in by_brute_force([tuple(r) for r in docs], 50)}
    got = repeated_text.run_without_repeats(spark, sf001).collect()
    assert {r.doc_id: (r.n_bytes - r.n_removed, r.kept_sha256) for r in got} == left
    assert sum(r.n_removed for r in got) > 0
