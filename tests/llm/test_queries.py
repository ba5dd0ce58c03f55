"""What the queries over a folder return, against brute force on a small made-up folder."""

from __future__ import annotations

import hashlib
import os
import random
import re
import subprocess
import sys
import zlib
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from cohortlens.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
sha = lambda data: hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, odd_texts, tmp_path_factory):
    """Made-up documents with odd texts, copies and shared passages, and made-up vectors."""
    rng = random.Random(5)
    prose = lambda n: " ".join(rng.choice(["der", "the", "una", "stone", "Baum", "río", "of", "#x", "<b>"]) + str(rng.randrange(30)) for _ in range(n))
    texts = [*odd_texts, *(prose(rng.randrange(5, 200)) for _ in range(60))]
    texts += [f"{texts[20]} {prose(5)}", f"{prose(9)}\n{texts[21]}\n{texts[21]}", texts[30], "a b c " * 30]
    path = str(tmp_path_factory.mktemp("folder"))
    rows = [(i, t, rng.choice(["en", "de", None]), rng.choice(["web", None])) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{path}/documents.parquet")
    vectors = [(i, [rng.gauss(0, 1) for _ in range(8)]) for i in range(240)] + [(240, None), (250, [1.0, float("nan")]), (260, [None] * 8)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>").write.parquet(f"{path}/embeddings.parquet")
    return path


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def test_digest_of_words_left(spark, folder, texts):
    words, first = {i: WORD.findall(t) for i, t in texts.items()}, {}
    for i in sorted(words):
        for k in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][k:k + 13]), i)
    got = queries.cut_repeated_passages(spark, folder).collect()
    assert len(got) == len(texts)
    for r in got:
        own = words[r.doc_id]
        gone = {j for k in range(len(own) - 12) if first[tuple(own[k:k + 13])] < r.doc_id for j in range(k, k + 13)}
        assert (r.n_words, r.n_removed, r.kept_sha256) == (len(own), len(gone), sha(" ".join(w for j, w in enumerate(own) if j not in gone)))


def test_digest_of_bytes_left(spark, folder, texts):
    data, first = {i: t.encode() for i, t in texts.items()}, {}
    for i in sorted(data):
        for k in range(len(data[i]) - 49):
            first.setdefault(data[i][k:k + 50], i)
    for r in queries.cut_repeated_bytes(spark, folder).collect():
        own = data[r.doc_id]
        gone = np.zeros(len(own) + 1, bool)
        for k in range(len(own) - 49):
            if first[own[k:k + 50]] < r.doc_id:
                gone[k:k + 50] = True
        spans = int((gone[:-1] & ~np.append(False, gone[:-1])[:-1]).sum())
        left = bytes(b for b, g in zip(own, gone, strict=False) if not g)
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == (len(own), int(gone.sum()), spans, sha(left))


def test_checksums_of_packed_pieces(spark, folder, texts, vocabulary):
    library, seen = Tokenizer.from_file(vocabulary("word_bpe_49k.json")), {}
    for r in queries.packed_sequences(spark, folder).collect():
        ids = np.array([*library.encode(texts[r.doc_id], add_special_tokens=False).ids, 1], "<u4")
        part = ids[r.start:r.start + r.length]
        assert r.start == 4096 * r.piece and r.ids_crc32 == zlib.crc32(part.tobytes()) and len(part) == r.length
        seen.setdefault(r.sequence_id, []).append((r.offset, r.length))
        texts_left = seen.setdefault("ids", {})
        texts_left[r.doc_id] = texts_left.get(r.doc_id, 0) + r.length - len(ids) * (r.piece == 0)
    assert set(seen.pop("ids").values()) == {0}
    total = sum(n for places in seen.values() for _, n in places)
    assert all(sum(n for _, n in places) <= 4096 for places in seen.values()) and len(seen) == -(-total // 4096)


def test_counts_behind_the_quality_verdicts(spark, folder, texts):
    for r in queries.quality_verdicts(spark, folder).collect():
        words = WORD.findall(texts[r.doc_id])
        lines = [line for line in texts[r.doc_id].split("\n") if WORD.search(line)]
        grams = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        repeated = {j for i, g in enumerate(grams) if grams.count(g) > 1 for j in range(i, i + 3)} if len(grams) < 2000 else set(range(len(words)))
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", texts[r.doc_id])), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words)) and not (r.base_failed and r.kept)


def test_digests_of_ids_and_decoded_texts(spark, folder, texts, vocabulary):
    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    for r in queries.encoded_documents(spark, folder).collect():
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256) == (len(ids), sha(np.array(ids, "<u4").tobytes()))
        assert r.decoded_sha256 == sha(library.decode(ids, skip_special_tokens=False))
    lengths = [len(library.encode(t, add_special_tokens=False).ids) for t in texts.values()]
    assert {r.n_tokens: r.n_docs for r in queries.token_length_histogram(spark, folder).collect()} == {n: lengths.count(n) for n in lengths}


def test_rounded_vectors_and_their_neighbours(spark, folder):
    rows = {r.vec_id: np.floor(256 * np.array(r.embedding, float)).astype(np.int64)
            for r in spark.read.parquet(f"{folder}/embeddings.parquet").where("vec_id < 240").collect()}
    want = []
    for q in range(0, 240, 50):
        best = sorted((-int(rows[q] @ v), i) for i, v in rows.items() if i != q)[:5]
        want += [(q, k, i, -s) for k, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, queries.nearest_embeddings(spark, folder).collect())) == want


def test_held_out_documents_and_texts_without_letters(spark, folder, texts):
    got = {r.doc_id: r for r in queries.document_languages(spark, folder).collect()}
    assert set(got) == set(texts)
    for i, r in got.items():
        assert r.held_out == (zlib.crc32(str(i).encode()) % 3 == 1) and 0 <= r.score <= 1
        assert r.lang_pred in ({"en", "de"} if any(c.isalpha() for c in texts[i]) else {"und"})


def test_classes_and_their_links(spark, folder, texts):
    got = {r.doc_id: r for r in queries.duplicate_classes(spark, folder).collect()}
    assert set(got) == set(texts) and got[74].class_id == 30 and got[5].class_id == got[9].class_id == 5


def test_workers_need_no_copy_of_the_package(folder, tmp_path):
    """Runs in a Spark of its own, whose workers start in another folder without this package on their path."""
    root = Path(queries.__file__).parents[2]
    script = f"""
import os, sys
sys.path.insert(0, {str(root)!r})
from cohortlens.session import local_session
from cohortlens.llm import queries as q
spark = local_session(2)
def missing(batches):
    import importlib.util
    import pyarrow as pa
    for _ in batches:
        yield pa.RecordBatch.from_arrays([pa.array([importlib.util.find_spec("cohortlens") is None])], ["missing"])
assert spark.range(1).mapInArrow(missing, "missing boolean").first()[0]
for job in (q.cut_repeated_passages, q.cut_repeated_bytes, q.packed_sequences, q.encoded_documents, q.token_length_histogram, q.nearest_embeddings,
            q.document_languages, q.duplicate_classes, q.quality_verdicts):
    assert job(spark, {folder!r}).count()
"""
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-3000:]
