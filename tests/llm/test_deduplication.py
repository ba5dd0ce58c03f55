"""Passage removal and the similarity join against brute force."""

from __future__ import annotations

import random
import re

from cohortlens.llm.near_duplicates import near_duplicates, task_groups
from cohortlens.llm.repeated_passages import remove_repeated

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def corpus(spark, seed=1, n=60):
    """Made-up texts that share passages, in several near copies."""
    rng = random.Random(seed)
    word = lambda: rng.choice("alpha beta gamma delta epsilon zeta eta theta iota kappa".split()) + str(rng.randrange(40))
    shared = [" ".join(word() for _ in range(30)) for _ in range(4)]
    texts = []
    for i in range(n):
        if i > 5 and rng.random() < 0.4:
            words = rng.choice(texts).split(" ")
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = word()
            texts.append(" ".join(words))
        else:
            texts.append(" ".join([*(word() for _ in range(rng.randrange(3, 90))), *rng.sample(shared, rng.randrange(2))]))
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_passages_match_brute_force(spark):
    docs = corpus(spark)
    texts = {r.doc_id: WORD.findall(r.text) for r in docs.collect()}
    first = {}
    for i, words in texts.items():
        for k in range(len(words) - 12):
            first.setdefault(tuple(words[k:k + 13]), i)
    found = 0
    for r in remove_repeated(docs).collect():
        words = texts[r.doc_id]
        gone = {j for k in range(len(words) - 12) if first[tuple(words[k:k + 13])] < r.doc_id for j in range(k, k + 13)}
        assert (r.n_words, r.n_removed) == (len(words), len(gone))
        assert WORD.findall(r.text) == [w for k, w in enumerate(words) if k not in gone]
        assert {j for s in r.removed for j in range(s.first_word, s.first_word + s.words)} == gone
        found += len(gone)
    assert found


def test_passages_of_odd_rows(spark, odd):
    got = remove_repeated(odd).collect()
    assert len(got) == odd.count() and {"lang", "kept"} <= set(got[0].asDict())
    by = {r.doc_id: r for r in got}
    assert by[0].text is None and by[0].n_words == 0
    assert by[5].n_removed == 0 and by[9].n_removed == 1200 and by[9].text == ""
    assert remove_repeated(odd.limit(0)).count() == 0


def test_links_match_brute_force(spark):
    docs = corpus(spark, seed=2)
    sets = {}
    for r in docs.collect():
        words = WORD.findall(r.text)
        sets[r.doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}
    near = {i: {j for j in sets if j != i and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in sets}

    def reached(i):
        seen, todo = {i}, [i]
        while todo:
            new = near[todo.pop()] - seen
            seen |= new
            todo += new
        return min(seen)

    got = {r.doc_id: (r.n_links, r.class_id) for r in near_duplicates(docs).collect()}
    assert got == {i: (len(near[i]), reached(i)) for i in sets}
    assert any(n for n, _ in got.values())


def test_links_of_odd_rows(spark, odd):
    got = {r.doc_id: r for r in near_duplicates(odd).collect()}
    assert len(got) == 13
    assert got[5].class_id == got[9].class_id == 5 and got[9].n_links == 1 and got[9].n_linked_texts == 0
    assert got[0].n_links == got[1].n_links == got[2].n_links == 0
    assert got[None].class_id is None and got[None].n_links == 0
    assert near_duplicates(odd.limit(0)).count() == 0


def test_groups_follow_the_size_of_what_is_sent(spark):
    visits = spark.range(1000).selectExpr("id AS rep", "sequence(1, 2000) AS cells", "300L AS n_grams")
    assert 1000 * 2000 * 300 * 8 / task_groups(visits) < 32 << 20
    assert task_groups(visits.limit(0)) == 64
