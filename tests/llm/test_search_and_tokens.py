import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm import packing, simhash, token_archive, topk_search
from tessera.llm.components import components
from tessera.llm.tokens import Encoder

TEXT = "doc_id long, text string, lang string, source string, n_chars long, ids string, start long"


@pytest.fixture(scope="session")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up rows: repeated, null, empty and long texts, a null id, columns named like inner ones."""
    rng = np.random.default_rng(5)
    texts = ["one two three. four", "one two three. four", "", None, "  a \n\n b\t c <|endoftext|> d", "x" * 5000,
             " ".join(rng.choice(["red", "blue.", "green", "été"], 9000)), "¿qué? 日本語。  　z"]
    rows = [(i if i != 2 else None, t, "en", "s", 1, "clash", 7) for i, t in enumerate(texts)] + [(0, texts[0], "en", "s", 1, "", 7)]
    return spark.createDataFrame(rows, TEXT)


def expected_ids(vocabulary, rows, end):
    t = Tokenizer.from_file(vocabulary)
    return [(r.doc_id, t.encode(r.text or "", add_special_tokens=False).ids + [end]) for r in rows]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_units_encode_like_whole_texts(vocabulary, odd_docs):
    rows = odd_docs.collect()
    got = Encoder(vocabulary).encode([r.text for r in rows])
    assert [np.frombuffer(g, "<u4").tolist() for g in got] == [ids[:-1] for _, ids in expected_ids(vocabulary, rows, 0)]


def test_units_encode_like_whole_texts_for_any_mix_of_characters(vocabulary):
    rng = np.random.default_rng(9)
    characters = list("ab1'\u00b2_ .,!\n\t\u00a0\u00e9\u65e5\u3000\u2019 s\u0663-\u0301")
    texts = ["".join(rng.choice(characters, int(rng.integers(30)))) for _ in range(5000)] + ["it's they've 'sx x's! !'s"]
    words = Encoder(vocabulary)
    whole = words.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(g, "<u4").tolist() for g in words.encode(texts)] == [e.ids for e in whole]


def test_special_strings_and_full_caches_change_no_id(vocabulary, monkeypatch):
    monkeypatch.setattr("tessera.llm.tokens.CACHED_BYTES", 1000)
    texts = ["a <|endoftext|> b", "<|endoftext|>", "x<|endoftext|><|endoftext|>.", "<|endoftext |>", "word, (word) word. word! été; a.b ,"] * 30
    plain = Tokenizer.from_file(vocabulary)
    assert [np.frombuffer(g, "<u4").tolist() for g in Encoder(vocabulary).encode(texts)] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_code_lengths_are_limited_and_optimal():
    fibonacci = np.array([1, 1, 2, 3, 5, 8, 13, 21])
    assert sorted(token_archive.code_lengths(fibonacci, 20)) == [1, 2, 3, 4, 5, 6, 7, 7]
    short = token_archive.code_lengths(fibonacci, 4)
    assert short.max() <= 4 and sum(2.0 ** -short) == 1
    assert token_archive.code_lengths(np.array([9])).tolist() == [1]
    with pytest.raises(ValueError):
        token_archive.code_lengths(np.ones(5), 2)


@pytest.mark.parametrize("n, kinds", [(0, 1), (1, 1), (255, 1), (256, 3), (70_000, 5000)])
def test_blocks_round_trip(n, kinds):
    rng = np.random.default_rng(n)
    ids = (rng.zipf(1.3, n) % kinds).astype("<u4")
    used, counts = np.unique(ids, return_counts=True)
    code = token_archive.Code(used, token_archive.code_lengths(counts))
    lengths = [n // 3, 0, n - n // 3]
    payloads, checkpoints = code.encode(ids, lengths)
    for payload, places, length, at in zip(payloads, checkpoints, lengths, [0, n // 3, n // 3]):
        assert (code.decode(payload, places, [length]) == ids[at:at + length]).all()


def test_archive_returns_every_document_in_order(spark, vocabulary, odd_docs, scratch_dir):
    token_archive.write_archive(token_archive.tokenised(odd_docs, vocabulary, 0), f"{scratch_dir}/a")
    got = sorted(token_archive.read_archive(spark, f"{scratch_dir}/a").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted([r.doc_id for r in got], key=lambda i: (i is not None, i or 0))
    at = 0
    for r in got:
        assert r.start == at and r.n_tokens == len(r.ids) // 4
        at += r.n_tokens
    want = expected_ids(vocabulary, odd_docs.collect(), 0)
    assert sorted((str(r.doc_id), zlib.crc32(r.ids)) for r in got) == sorted((str(d), crc(i)) for d, i in want)
    token_archive.write_archive(token_archive.tokenised(odd_docs.limit(0), vocabulary, 0), f"{scratch_dir}/b")
    assert token_archive.read_archive(spark, f"{scratch_dir}/b").count() == 0


def plan_cost(places, penalties, chosen, window):
    at = dict(zip(places, penalties))
    total = 0
    for a, b in zip(chosen, chosen[1:]):
        free = at[b] == packing.DOCUMENT and (b - a) & (b - a - 1) == 0
        total += (0 if free else window - (b - a)) + at[b] + 1
    return total


def test_cuts_cost_as_little_as_any_other():
    rng = np.random.default_rng(1)
    for _ in range(40):
        places = [0, *np.cumsum(rng.integers(1, 8, 11)).tolist()]
        penalties = [0, *rng.choice([0, 2, 8], 10).tolist(), 0]
        best = {0: 0}
        for j in range(1, 12):
            best[j] = min(best[i] + plan_cost(places, penalties, [places[i], places[j]], 16)
                          for i in range(j) if places[j] - places[i] <= 16)
        assert plan_cost(places, penalties, packing.cuts(places, penalties, 16), 16) == best[11]


def test_packing_keeps_every_id_once_without_gaps(vocabulary, odd_docs):
    pieces = packing.pack(odd_docs, vocabulary, 1, window=64).collect()
    want = sorted((str(d), crc(i)) for d, i in expected_ids(vocabulary, odd_docs.collect(), 1))
    docs, got = [], []
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        docs.append(p)
    data = b""
    for p in docs:  # documents keep their order, so pieces of one follow each other
        assert p.start * 4 == len(data) and p.length * 4 == len(p.ids)
        data += p.ids
        if len(data) == 4 * p.doc_tokens:
            got.append((str(p.doc_id), zlib.crc32(data)))
            data = b""
    assert sorted(got) == want
    filled = {}
    for p in docs:
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert max(filled.values()) <= 64
    assert packing.pack(odd_docs.limit(0), vocabulary, 1).count() == 0


def test_only_sentences_longer_than_a_window_are_cut_inside(spark, vocabulary):
    rng = np.random.default_rng(4)
    said = lambda n: " ".join(rng.choice(["red", "green", "blue"], n)) + "."
    texts = [" ".join(said(int(n)) for n in rng.choice([3, 12, 40, 90], 30)) for _ in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ends = Encoder(vocabulary).ends_sentence()
    whole = dict(expected_ids(vocabulary, docs.collect(), 1))
    inside = 0
    for p in packing.pack(docs, vocabulary, 1, window=64).filter("start > 0").collect():
        ids = np.array(whole[p.doc_id])
        borders = np.concatenate([[0], np.flatnonzero(ends[ids]) + 1, [len(ids)]])
        if p.start not in borders:
            at = np.searchsorted(borders, p.start)
            inside += 1
            assert borders[at] - borders[at - 1] > 64
    assert inside > 0


def brute_top_k(rows, asked, k, scale=1024):
    usable = {}
    for i, v in rows:
        if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v):
            usable.setdefault(i, []).append([int(np.floor(scale * float(x))) for x in v])
    out = []
    for q in asked:
        for rank, (score, i) in enumerate(sorted(
                (-max(sum(a * b for a, b in zip(min(usable[q]), v)) for v in vs), i)
                for i, vs in usable.items() if i != q)[:k], 1):
            out.append((q, rank, i, -score))
    return sorted(out)


def test_top_k_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "SHARD_ROWS", 7)
    monkeypatch.setattr(topk_search, "QUERY_BLOCK", 4)
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.integers(-2, 3, 4) / 8]) for i in range(300)]
    rows += [(300, None), (301, [1.0, None, 0.0, 0.0]), (302, [float("nan")] * 4), (303, [float("inf"), 0.0, 0.0, 0.0]),
             (5, [0.25] * 4), (7, rows[7][1]), (None, [1.0] * 4)]
    df = spark.createDataFrame([(*r, 1, 2) for r in rows], "vec_id long, embedding array<float>, score int, shard int")
    got = topk_search.top_k(df.filter("vec_id % 20 = 0"), df, k=5)
    assert sorted(map(tuple, got.collect())) == brute_top_k(rows, range(0, 300, 20), 5)
    assert topk_search.top_k(df.limit(0), df).count() == 0
    large = spark.createDataFrame([(1, [1e15, 1.0]), (2, [1.0, 3.0]), (3, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert [r.vec_id for r in topk_search.top_k(large.filter("vec_id = 1"), large).orderBy("rank").collect()] == [2, 3]


def brute_groups(prints, distance):
    group = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints:
            for j, b in prints:
                if ((a ^ b) & (2 ** 64 - 1)).bit_count() <= distance and group[i] != group[j]:
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    return group


def test_fingerprint_by_definition():
    import xxhash
    words = "The cat SAT on the mat the cat sat on".lower().split(" ")
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(len(words) - 3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint("The cat SAT\ton the\n mat the cat sat on ") & (2 ** 64 - 1) == want
    assert simhash.fingerprint("two words") & (2 ** 64 - 1) == xxhash.xxh64_intdigest("two words", 42)
    assert simhash.fingerprint(" \n") == simhash.fingerprint(None) == 0


def test_near_duplicates_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE_ROWS", 8)
    rng = np.random.default_rng(3)
    rows = []
    for i in range(160):
        words = rng.choice(list("abcdefghijklmnop"), 400)
        for copy in range(int(rng.integers(1, 4))):
            words = words.copy()
            words[int(rng.integers(400))] = "new"
            rows.append((1000 - len(rows), " ".join(words), "x"))
    rows += [(2000, None, "x"), (2001, "", "x"), (3, rows[0][1], "x"), (None, rows[0][1], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component string")
    got = simhash.near_duplicates(docs).collect()
    want = brute_groups([(i, simhash.fingerprint(t)) for i, t, _ in rows if i is not None], 4)
    assert len(set(want.values())) < len(rows) - 40
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == want
    assert len(got) == len(rows) and {len(r.fingerprint) for r in got} == {16}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7), (None, 3)], "a long, b long")
    got = {r.node: r.component for r in components(edges).collect()}
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}
