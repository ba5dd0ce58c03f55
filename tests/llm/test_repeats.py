"""Byte-level passages and periodic runs against brute force, on made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from cohortlens.llm import byte_passages
from cohortlens.llm.byte_passages import find_snippets, merge_scan, remove_repeated_bytes, text_bytes
from cohortlens.llm.periodic_runs import collapse_runs
from cohortlens.llm.repeated_passages import remove_repeated

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def copies(seed, n=80):
    """Texts that share stretches of all lengths around the limit, cut anywhere."""
    rng = random.Random(seed)
    letters = "abcdefgh éß日 \n"
    texts = []
    for _ in range(n):
        parts = ["".join(rng.choice(letters) for _ in range(rng.randrange(60)))]
        for _ in range(rng.randrange(4)):
            if texts:
                old = rng.choice(texts)
                at = rng.randrange(len(old) + 1)
                parts.append(old[at:at + rng.randrange(20, 120)])
            parts.append(rng.choice(["", "ab" * 70, " " * 130, "x"]))
        texts.append("".join(parts))
    return texts


def brute_bytes(rows, width):
    first = {}
    for i, t in sorted(rows):
        for k in range(len(t) - width + 1):
            first.setdefault(t[k:k + width], i)
    for i, t in rows:
        gone = {j for k in range(len(t) - width + 1) if first[t[k:k + width]] < i for j in range(k, k + width)}
        yield i, gone, bytes(b for j, b in enumerate(t) if j not in gone)


def test_repeated_bytes_match_brute_force(spark):
    rows = list(enumerate(copies(4)))
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in remove_repeated_bytes(docs).collect()}
    removed = 0
    for i, gone, left in brute_bytes([(i, t.encode()) for i, t in rows], 50):
        assert bytes(got[i].text) == left and got[i].n_removed == len(gone)
        assert {j for s in got[i].removed for j in range(s.first_byte, s.first_byte + s.bytes)} == gone
        assert len(got[i].removed) == sum(j - 1 not in gone for j in gone)
        removed += len(gone)
    assert removed


def test_repeated_bytes_of_odd_rows(spark, odd):
    got = remove_repeated_bytes(odd.withColumn("block", F.lit(1))).collect()
    assert len(got) == odd.count() and {"lang", "kept", "block"} <= set(got[0].asDict())
    by = {r.doc_id: r for r in got}
    assert by[0].text is None and by[0].n_bytes == 0 and by[1].n_bytes == 0
    assert by[5].n_removed == 0 and by[9].n_removed == 5600 and by[9].text == b""
    assert remove_repeated_bytes(odd.limit(0)).count() == 0


def test_snippets_do_not_depend_on_the_order_of_rows(monkeypatch):
    monkeypatch.setattr(byte_passages, "AT_ONCE", 700)
    rows = list(enumerate([*copies(5), "ab" * 2000, "x" * 3001]))

    def found(rows):
        data, bounds = text_bytes(pa.array([t for _, t in rows]))
        got = find_snippets(data, bounds, np.array([i for i, _ in rows]), np.zeros(len(rows), bool), 50, 7)
        texts = [data[got.start[k]:got.start[k] + got.windows[k] + 49].tobytes() for k in got.sample]
        return list(zip(got.bucket.tolist(), got.first.tolist(), texts, strict=True)), got.windows.sum()

    first = found(rows)
    assert first[1] == sum(max(len(t.encode()) - 49, 0) for _, t in rows)
    for seed in range(4):
        random.Random(seed).shuffle(rows)
        assert found(rows) == first


def test_largest_possible_id_is_an_id(spark):
    text = " ".join(f"word{i}" for i in range(30))
    docs = spark.createDataFrame([(-1, text), (2**63 - 1, text), (None, text)], "doc_id long, text string")
    for cut, size in ((remove_repeated_bytes(docs), len(text)), (remove_repeated(docs), 30)):
        assert {r.doc_id: r.n_removed for r in cut.collect()} == {-1: 0, 2**63 - 1: size, None: 0}


def test_one_long_text_against_its_copy(spark):
    rng = random.Random(9)
    text = "".join(rng.choice("abcdefghij ") for _ in range(3_000_000))
    rows = [(1, text), (2, "head " + text[:2_500_000] + " tail")]
    got = {r.doc_id: r for r in remove_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].n_removed == 0 and 2_500_000 <= got[2].n_removed <= 2_500_004 and len(got[2].removed) == 1


def test_family_of_sorted_arrays_finds_what_comes_twice():
    rng = np.random.default_rng(2)
    batches = [np.sort(rng.integers(0, 5000, rng.integers(0, 300)).astype("S16")) for _ in range(40)]
    values, counts = np.unique(np.concatenate(batches), return_counts=True)
    assert merge_scan(batches).tolist() == values[counts > 1].tolist()


def brute_runs(words, rounds, least):
    out = []
    for p in range(1, len(words) // rounds + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            n = j - i + p
            smaller = any(all(words[x] == words[x + q] for x in range(i, i + n - q)) for q in range(1, p))
            if j > i and n >= max(least, rounds * p) and not smaller:
                out.append((i, n, p))
            i = max(j, i + 1)
    return sorted(out, key=lambda r: (r[0], r[2]))


def test_runs_match_brute_force(spark):
    rng = random.Random(6)
    rows = []
    for i in range(150):
        words = [rng.choice("a b c".split()) for _ in range(rng.randrange(40))]
        for _ in range(rng.randrange(3)):
            at, p = rng.randrange(len(words) + 1), rng.randrange(1, 12)
            words[at:at] = ([rng.choice("abcdef") for _ in range(p)] * 9)[:rng.randrange(9 * p)]
        rows.append((i, rng.choice([" ", "\n", " \t "]).join(words)))
    got = {r.doc_id: r for r in collapse_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    found = 0
    for i, text in rows:
        words = WORD.findall(text)
        runs = brute_runs(words, 4, 6)
        gone = {j for s, n, p in runs for j in range(s + p, s + n)}
        assert [(r.start, r.length, r.period) for r in got[i].runs] == runs
        assert WORD.findall(got[i].text) == [w for j, w in enumerate(words) if j not in gone] and got[i].n_removed == len(gone)
        found += len(runs)
    assert found > 50


def test_runs_of_odd_rows(spark, odd):
    got = collapse_runs(odd).collect()
    by = {r.doc_id: r for r in got}
    assert len(got) == odd.count() and by[0].text is None and by[2].text == " \t\n" and by[0].runs == []
    assert by[5].text == "one two three" and [tuple(r) for r in by[5].runs] == [(0, 1200, 3)]
    assert collapse_runs(odd.limit(0)).count() == 0
