"""Quality, toxicity, language, licence and search operators."""

from __future__ import annotations

import time
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from cohortlens.llm import language_mixture, licences, toxicity
from cohortlens.llm.licences import scan_licences
from cohortlens.llm.metric_tree import Cells, top_k
from cohortlens.llm.quality_rules import judge


def test_counts_and_verdicts(spark):
    # made-up texts: varied prose, shouting, repeated phrases, sign noise
    prose = [" ".join(f"word{(i * 7 + j * j) % 991}" for j in range(80)) for i in range(40)]
    bad = {100: prose[0].upper(), 101: "again and again " * 30, 102: prose[1].replace(" ", " ### "), 103: "too short"}
    docs = spark.createDataFrame([*enumerate(prose), *bad.items()], "doc_id long, text string") \
        .withColumns({"lang": F.lit("en"), "source": F.lit("web")})
    got = {r.doc_id: r for r in judge(docs).collect()}
    assert {i for i, r in got.items() if not r.kept} == set(bad)
    assert got[101].base_failed and got[103].base_failed and not got[100].base_failed
    assert (got[101].n_words, got[101].n_repeat_words) == (90, 90)
    small = spark.createDataFrame([(1, "a b c x\na b c\n\n \na b c x\n$|")], "doc_id long, text string").withColumns(
        {"lang": F.lit(None).cast("string"), "source": F.lit(None).cast("string")})
    r = judge(small).first()
    assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (12, 13, 2, 1, 11)


def test_quality_of_odd_rows(odd):
    got = judge(odd).collect()
    assert len(got) == odd.count() and not any(r.kept for r in got if r.doc_id not in (5, 9))
    assert judge(odd.limit(0)).count() == 0


def labelled(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").where("quality = 1")
    return docs.join(labels.select("doc_id", (F.col("toxic") == 1).alias("is_toxic")), "doc_id")


def test_toxicity_on_held_out_documents(spark, data_root):
    rows = labelled(spark, data_root)
    model = toxicity.fit(rows.where("doc_id % 3 != 1"), toxic="is_toxic")
    assert (np.diff(model.thresholds) > 0).all()
    got = toxicity.severity(rows.where("doc_id % 3 = 1"), model).groupBy("is_toxic").agg(F.avg(F.col("toxic").cast("int"))).collect()
    rates = dict(tuple(r) for r in got)
    assert rates[True] > 0.9 and rates[False] < 0.01


def test_toxicity_does_not_grow_with_length(spark, data_root):
    rows = labelled(spark, data_root)
    model = toxicity.fit(rows.where("doc_id % 3 != 1"), toxic="is_toxic")
    held_out = rows.where("doc_id % 3 = 1").select("doc_id", "lang", "is_toxic", "text").orderBy("doc_id").collect()
    long = []  # made-up long documents: clean ones of a language joined
    for lang in ("en", "de", "fr", "es"):
        texts = [r.text for r in held_out if r.lang == lang and not r.is_toxic and r.text]
        for size in (100_000, 500_000):
            for start in range(0, 40, 10):
                text = "\n".join(texts[start:] + texts[:start])
                long.append((lang, (text * (size // len(text) + 1))[:size], False))
    insults = next(r.text for r in held_out if r.lang == "en" and r.is_toxic and "stupid" in r.text and "idiot" in r.text and "moron" in r.text)
    long.append(("en", long[0][1] + "\n" + insults, True))
    got = toxicity.severity(spark.createDataFrame(long, "lang string, text string, expected boolean"), model)
    assert got.where("toxic != expected").count() == 0


def test_toxicity_of_odd_rows_and_without_examples(odd):
    model = toxicity.fit(odd.withColumn("is_toxic", F.lit(False)), toxic="is_toxic")
    got = toxicity.severity(odd, model).collect()
    assert len(got) == odd.count() and not any(r.toxic for r in got)


def test_languages_on_held_out_documents(spark, data_root, odd):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = language_mixture.learn(docs.where("doc_id % 3 != 1"))
    got = language_mixture.identify(docs.where("doc_id % 3 = 1"), model)
    assert got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    strange = {r.doc_id: r for r in language_mixture.identify(odd, model).collect()}
    assert all(strange[i].lang_pred == "und" and strange[i].score == 0 for i in (0, 1, 2))
    assert all(0 <= r.score <= 1 for r in strange.values())
    nothing = language_mixture.identify(odd, language_mixture.learn(odd.limit(0)))
    assert {r.lang_pred for r in nothing.collect()} == {"und"}


def test_mixed_languages_share_a_document(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    one = {r.lang: r.text for r in docs.where("n_chars BETWEEN 1500 AND 4000").groupBy("lang").agg(F.first("text").alias("text")).collect()}
    mixed = spark.createDataFrame([(one["en"][:1500] + " " + one["es"][:1500],)], "text string")
    r = language_mixture.identify(mixed, language_mixture.learn(docs)).first()
    assert {"en", "es"} <= set(r.languages) and r.languages["en"] > 0.25 and r.languages["es"] > 0.25


def test_licences_pass_to_files_below(spark):
    files = spark.createDataFrame([
        ("a/LICENSE", "Released under the MIT License.\nmore words follow here"), ("a/x.py", "code"), ("a/b/COPYING.txt", "Licensed under CC BY-NC 4.0."),
        ("a/b/c/y.py", "licence talk is not a notice"), ("a/b/z.py", "Licensed under the Apache License, Version 2.0.\ncode"), ("q/w.py", None),
        (None, "text"), ("top.txt", "")], "path string, text string")
    got = {r.path: (r.licence, r.origin, r.licence_dir) for r in scan_licences(files).collect()}
    assert got["a/x.py"] == ("MIT", "directory", "a")
    assert got["a/b/c/y.py"] == ("CC-BY-NC-4.0", "directory", "a/b")
    assert got["a/b/z.py"] == ("Apache-2.0", "notice", "a/b")
    assert got["q/w.py"] == got[None] == got["top.txt"] == (None, None, None)
    assert scan_licences(files.limit(0)).count() == 0


def test_licence_at_the_top_of_a_tree(spark):
    files = spark.createDataFrame([("LICENSE", "MIT License"), ("src/x.py", "code"), ("src/a/y.py", "code"), ("z.py", "code"), ("/abs/w.py", "code"),
                                   ("/COPYING", "ISC License")], "path string, text string")
    got = {r.path: (r.licence, r.licence_dir) for r in scan_licences(files).collect()}
    assert got["src/x.py"] == got["src/a/y.py"] == got["z.py"] == ("MIT", "") and got["/abs/w.py"] == ("ISC", "/")


def test_headers_and_whole_licence_texts(spark):
    texts = {p.stem: p.read_text("utf-8") for p in (Path(__file__).parent / "licence_files").glob("*.txt")}
    whole = {p.stem: p.read_text("utf-8") for p in (Path(licences.__file__).parent / "licence_texts").glob("*.txt")}
    gpl = """it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version {} of the License, or
(at your option) any later version."""
    code = "\n\ndef area(width, height):\n    return width * height\n" * 20
    apache = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS."""
    commented = lambda t: "\n".join(f"# {line}" for line in t.split("\n")) + code
    cases = [(texts["mit"], "MIT"), (texts["bsd_2"], "BSD-2-Clause"), (texts["bsd_3"], "BSD-3-Clause"), *((t, name) for name, t in whole.items()),
             (commented(texts["bsd_3"]), "BSD-3-Clause"), (commented(texts["mit"].replace("MIT License", "")), "MIT"),
             (commented("This program is free software; you can redistribute it and/or modify\n" + gpl.format(2)), "GPL-2.0-or-later"),
             (commented("This program is free software: you can redistribute it and/or modify\n" + gpl.format(3)), "GPL-3.0-or-later"),
             (commented(gpl.format(3).replace("GNU", "GNU Lesser")), "LGPL-3.0-or-later"), (commented(gpl.format(3).replace("GNU", "GNU Affero")), "AGPL-3.0-or-later"),
             ("/* This program is free software; you can redistribute it and/or modify\n * it under the terms of the GNU General Public License version 2 as\n"
              " * published by the Free Software Foundation.\n */" + code, "GPL-2.0-only"),
             (commented(apache), "Apache-2.0"), (apache.replace("\n", " ") + code, "Apache-2.0"), (apache.replace("2.0", "1.1") + code, None),
             ("MIT License", "MIT"), ("GNU GENERAL PUBLIC LICENSE\n   Version 2, June 1991", "GPL-2.0-only"),
             ("This program is licensed under the GNU General Public License, version 3.", "GPL-3.0-only"),
             ("// SPDX-License-Identifier: GPL-2.0+\n" + code, "GPL-2.0-or-later"), ("Licensed under CC BY-NC-SA 4.0.", None),
             ("The general public may license the software of the foundation. " * 50, None), *((f"{code} {i}", None) for i in range(100))]
    files = spark.createDataFrame([(i, f"{i}/f", t) for i, (t, _) in enumerate(cases)], "n int, path string, text string")
    got = {r.n: r.licence for r in scan_licences(files).collect()}
    assert {i: (got[i], t[:60]) for i, (t, name) in enumerate(cases) if got[i] != name} == {}


def test_search_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    data = rng.integers(-60, 60, (700, 12))
    data[100:250] = data[100]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    vectors = spark.createDataFrame([*rows, rows[3], (None, [1]), (9000, None), (9001, []), (9002, [1, 2])], "id long, vector array<long>")
    got = {}
    for r in top_k(vectors, vectors.where("id % 50 = 0"), page_rows=4).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.id, r.score)
    for q in range(0, 700, 50):
        scores = data @ data[q]
        best = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:5]
        assert got.pop(q) == {k + 1: (int(i), int(scores[i])) for k, i in enumerate(best)}
    assert not got


def test_search_in_many_blocks_of_nearby_vectors(spark):
    rng = np.random.default_rng(6)
    centres = rng.integers(-900, 900, (12, 8))
    data = centres[rng.integers(0, 12, 3000)] + rng.integers(-20, 20, (3000, 8))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "id long, vector array<long>")
    got = sorted(tuple(r) for r in top_k(vectors, vectors.where("id % 100 = 0"), block_rows=40, query_rows=10, max_cells=20).collect())
    want = []
    for q in range(0, 3000, 100):
        scores = data @ data[q]
        best = [int(i) for i in np.lexsort((np.arange(3000), -scores)) if i != q][:5]
        want += [(q, k + 1, i, int(scores[i])) for k, i in enumerate(best)]
    assert got == want


def test_cells_out_of_reach_are_skipped():
    cells = Cells(np.array([[100.0, 0], [-100, 0], [0, 1]]), np.array([5.0, 5, 0]), np.array([0, 1, 3]), np.array([1, 2, 0]))
    queries = np.array([[10.0, 0], [-10, 0], [10, 0]])
    assert cells.reach(queries, np.array([1000.0, 1050, -np.inf])).tolist() == [[True, False, False], [False, True, False], [True, True, False]]
    assert cells.home(queries).tolist() == [0, 1, 0]


def test_search_is_exact_for_large_products(spark):
    rng = np.random.default_rng(7)
    data = rng.integers(900_000_000, 900_000_004, (200, 3))  # scores near 2^61 that differ in their last digits
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "id long, vector array<long>")
    for r in top_k(vectors, vectors.where("id = 7"), k=3, page_rows=4).collect():
        scores = data @ data[7]
        best = [i for i in np.lexsort((np.arange(200), -scores)) if i != 7]
        assert (r.id, r.score) == (best[r.rank - 1], scores[best[r.rank - 1]])


def test_time_grows_with_the_length_of_a_list_of_notices():
    """Made-up lists of third-party notices in which every header is nearly, but not quite, a standard one."""
    header = ('Licensed under the Apache License, Version 1.1 (the "License"); you may not use this file except in compliance with the License. '
              "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-1.1 for part {} of the work.\n")
    passages = licences.standard_passages()
    words = licences.notice_words(pa.array([p.text + " " + p.needs + " " + p.bars for p in passages]))
    terms = pa.array(sorted({*words.distinct.to_pylist()} - {""}))
    finder = licences.PassageFinder(passages, terms, np.ones(len(terms)), 3.0, 0.8)
    times = []
    for n in (1_000, 10_000):
        text = pa.array(["".join(header.format(i) for i in range(n))])
        start = time.process_time()
        assert not [x for x in finder.find(text) if passages[x[1]].licence == "Apache-2.0"]
        times.append(time.process_time() - start)
    assert times[1] < 25 * times[0] + 1
