"""Encoding, packing and counting against the tokenizers library."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortlens.llm.packing import best_fit, pack, token_pieces
from cohortlens.llm.token_counts import length_histogram, token_lengths
from cohortlens.llm.word_table import block_words, cut_words, encode


def ids(data):
    return np.frombuffer(data, "<u4").tolist()


def test_round_trip(spark, odd, vocabulary):
    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    texts = {r.doc_id: r.text or "" for r in odd.collect()}
    got = encode(odd, vocabulary("byte_bpe_50k.json")).collect()
    assert len(got) == odd.count()
    for r in got:
        want = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert ids(r.ids) == want and r.n_tokens == len(want)
        assert r.decoded == library.decode(want, skip_special_tokens=False)
    assert encode(odd.limit(0), vocabulary("byte_bpe_50k.json")).count() == 0


def test_blocks_are_cut_a_slice_at_a_time():
    part = pa.record_batch({"text": pa.array(["a b  c", None, "", "b\u3000a a", " b", "c b a"] * 3)})
    whole, cut = cut_words(part.column("text")), block_words(part, "text", limit=7)
    assert whole.bounds.tolist() == cut.bounds.tolist()
    assert whole.distinct.take(pa.array(whole.codes)).equals(cut.distinct.take(pa.array(cut.codes)))


def test_packed_pieces(spark, odd, vocabulary):
    library = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    pieces = token_pieces(odd.where("doc_id != 3"), vocabulary("word_bpe_49k.json"), end_id=1, capacity=256)
    packed = pack(pieces, capacity=256).collect()
    places, texts = {}, {}
    for r in packed:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
        texts.setdefault(r.doc_id, []).append((r.start, ids(r.ids)))
    for found in places.values():
        at = 0
        for offset, length in sorted(found):
            assert offset == at
            at += length
        assert at <= 256
    for r in odd.where("doc_id != 3").collect():
        assert sum((x for _, x in sorted(texts[r.doc_id])), []) == [*library.encode(r.text or "", add_special_tokens=False).ids, 1]
    assert pack(pieces.limit(0)).count() == 0


def test_tightest_sequence_wins():
    sizes = np.random.default_rng(3).integers(1, 101, 300)
    rooms, want = [], []
    for i in np.argsort(-sizes, kind="stable"):
        fits = [(room, k) for k, room in enumerate(rooms) if room >= sizes[i]]
        if not fits:
            rooms.append(100)
            fits = [(100, len(rooms) - 1)]
        room, k = min(fits)
        rooms[k] -= sizes[i]
        want.append(room)
    sequence, offset = best_fit(sizes, 100)
    assert (100 - offset)[np.argsort(-sizes, kind="stable")].tolist() == want
    assert len(set(sequence.tolist())) == len(rooms)


def test_length_histogram(spark, odd, vocabulary):
    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    odd = odd.union(spark.createDataFrame([(99, "a" + white * 1_000_000 + "b", "", "", 0, True) for white in " \n"], odd.schema))
    counted = token_lengths(odd, vocabulary("byte_bpe_50k.json"))
    lengths = sorted(r.n_tokens for r in counted.collect())
    assert lengths == sorted(len(library.encode(r.text or "", add_special_tokens=False).ids) for r in odd.collect())
    for r in length_histogram(counted).collect():
        longer = [x for x in lengths if x >= r.n_tokens]
        assert (r.n_docs, r.docs_from, r.tokens_from) == (lengths.count(r.n_tokens), len(longer), sum(longer))
        assert r.truncated_total == sum(min(x, r.n_tokens) for x in lengths)
        assert abs(r.share_below - (1 - len(longer) / len(lengths))) < 1e-12
    assert length_histogram(counted.where(F.lit(False))).count() == 0
