import random
import re
from collections import Counter, defaultdict

from tessera.llm import source_audit

SCHEMA = "doc_id long, text string, lang string, source string, n long, term string"


def by_brute_force(rows, min_docs, top):
    in_docs, counts, sources, out = defaultdict(Counter), defaultdict(Counter), defaultdict(set), set()
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        in_docs[lang].update(set(terms))
        counts[lang, source].update(terms)
        counts[lang, None].update(terms)
        sources[lang].add(source)
    for lang, names in sources.items():
        kept = [t for t, n in in_docs[lang].items() if n >= min_docs]
        total = {s: sum(counts[lang, s][t] for t in kept) for s in [*names, None]}
        p = {(s, t): 1 + 10**9 * (counts[lang, s][t] + 2) // (total[s] + 2 * len(kept)) for s in [*names, None] for t in kept}
        apart = lambda a, b: (a - b) ** 2 // (a + b)
        for s in names:
            pairs = [(-sum(apart(p[s, t], p[o, t]) for t in kept), o.encode()) for o in names if o != s]
            terms = [(-apart(p[s, t], p[None, t]), t.encode()) for t in kept if counts[lang, s][t] and p[s, t] > p[None, t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -v, rank) for rank, (v, item) in enumerate(items, 1)}
    return out


def rows_of(df):
    return [tuple(r) for r in df.select("lang", "source", "part", "item", "value", "rank").collect()]


def test_audit_equals_brute_force(spark, monkeypatch):
    # Made-up documents: short, medium and long terms, nulls, repeated rows, and sources without terms.
    monkeypatch.setattr(source_audit, "COUNTED_BYTES", 2000)
    rnd = random.Random(3)
    words = ["".join(rnd.choice("abÀé日") for _ in range(rnd.choice([1, 3, 7, 8, 9, 15, 16, 17, 40]))) for _ in range(80)]
    rows = [(i, rnd.choice([" ", "1", "\0", "_"]).join(rnd.choice([w, w.upper(), w]) for w in rnd.choices(words, k=rnd.randint(0, 60))),
             rnd.choice(["en", "de", None]), rnd.choice(["a", "b", "ü", None]), 1, "clash") for i in range(200)]
    rows += [rows[0], (1, None, "en", "none", 1, ""), (1, "123", "xx", "a", 1, ""), (None, "rare words", "xx", "b", 1, "")]
    got = rows_of(source_audit.audit(spark.createDataFrame(rows, SCHEMA).repartition(3), 5, 7))
    assert len(got) == len(set(got)) and set(got) == by_brute_force(rows, 5, 7)
    assert source_audit.audit(spark.createDataFrame([], SCHEMA)).count() == 0


def test_audit_of_the_whole_table(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang", "source").collect()
    assert set(rows_of(source_audit.run_source_audit(spark, sf001))) == by_brute_force(docs, 10, 10)


def test_shares_do_not_overflow():
    assert source_audit.share(8 * 10**15 - 1, 8 * 10**15) == 1 + 10**9 * (8 * 10**15 - 1) // (8 * 10**15)
