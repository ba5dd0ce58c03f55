"""Documents ranked for items, against a plain loop over all pairs."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from cohortlens.llm.lexical_ranking import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items, k=10):
    counted = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    holders = Counter(t for _, c in counted for t in c)
    for item, text in items:
        scores = []
        for i, c in counted:
            m = 10 + 90 * c.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(terms(text)) if t in c)
            if score > 0:
                scores.append((-score, i))
        yield from ((item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1))


def test_ranking_matches_brute_force(spark):
    rng = random.Random(8)
    word = lambda: rng.choice(["Alpha", "beta", "GAMMA", "Éclair", "éclair", "x1", "日本", "w"]) + str(int(rng.paretovariate(0.6)) % 60)
    texts = [" ".join(word() for _ in range(rng.randrange(60))) for _ in range(300)]
    texts[100:160] = [texts[100]] * 60  # ties
    docs = [*enumerate(texts), (900, None), (901, "?! -"), (902, "beta1-beta1_beta1")]
    rng.shuffle(docs)
    items = [*((i, " ".join(word() for _ in range(12))) for i in range(20)), (20, texts[100]), (21, None), (22, "nowhere")]
    tables = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    want = sorted(brute(docs, items))
    assert sorted(map(tuple, rank_documents(*tables).collect())) == want
    # Small tiles and parts change nothing.
    assert sorted(map(tuple, rank_documents(*tables, item_bytes=700, tile_docs=7, tile_items=3).collect())) == want


def test_ranking_of_odd_rows(spark, odd):
    items = spark.createDataFrame([("q", "one a"), ("q", "three"), (None, "clock")], "item_id string, text string")
    got = rank_documents(odd, items).collect()
    assert {r.doc for r in got if r.item == "q"} >= {3, 5, 9} and [r.doc for r in got if r.item is None] == [8]
    assert None not in {r.doc for r in got}
    assert rank_documents(odd.limit(0), items).count() == 0 and rank_documents(odd, items.where(F.lit(False))).count() == 0
