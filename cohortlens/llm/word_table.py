"""Byte-level BPE of a corpus through a table of its distinct words.

A text is cut before every white space that follows other text; no token of
the vocabulary crosses such a cut, so a text's ids are those of its words in
order.  Each block of documents sends its distinct words to the partitions of
the word table, where each word of the corpus is encoded once; the ids go back
to the block and take the words' positions.  Decoding looks every id up in the
vocabulary's table of pieces.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.llm.blocks import count_blocks
from cohortlens.llm.bpe import byte_letters
from cohortlens.llm.worker import kept
from cohortlens.llm.words import Words, hash_words, one_array, slices, spread

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

# White space outside ASCII, in UTF-8.
WIDE = [chr(c).encode() for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]


def cut_words(texts: pa.Array) -> Words:
    """Cut every text before each white space that follows another character; nothing is dropped."""
    texts = pa.compute.fill_null(one_array(texts), "").cast(pa.large_string())
    if not len(texts):
        return Words(np.zeros(0, np.int64), np.zeros(1, np.int64), pa.array([], pa.string()))
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8)[offsets[0]:offsets[-1]] if held else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    space = (data - np.uint8(9)) < 5
    space |= data == 32
    for first in {c[0] for c in WIDE}:
        at = np.flatnonzero(data == first)
        for c in (c for c in WIDE if c[0] == first) if len(at) else ():
            hit = at[at + len(c) <= len(data)]
            for i in range(1, len(c)):
                hit = hit[data[hit + i] == c[i]]
            for i in range(len(c)):
                space[hit + i] = True
    heads = np.zeros(len(data) + 1, bool)
    heads[1:-1] = space[1:] & ~space[:-1]
    heads[offsets] = True
    starts = np.flatnonzero(heads)
    pieces = pa.Array.from_buffers(pa.string(), len(starts) - 1, [None, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(data)])
    coded = pieces.dictionary_encode()
    return Words(coded.indices.to_numpy(), np.searchsorted(starts, offsets), coded.dictionary)


def block_words(part: pa.RecordBatch, text: str, limit: int = 4 << 20) -> Words:
    """The words of a block, cut about ``limit`` bytes of text at a time to keep little in memory at once."""
    cut = [cut_words(some.column(text)) for some in slices(iter([part]), text, limit)]
    if len(cut) < 2:
        return cut[0] if cut else cut_words(part.column(text))
    coded = pa.chunked_array([pa.DictionaryArray.from_arrays(pa.array(w.codes, pa.int32()), w.distinct) for w in cut]).unify_dictionaries()
    sizes = np.concatenate([np.diff(w.bounds) for w in cut])
    return Words(np.concatenate([c.indices.to_numpy() for c in coded.chunks]), np.concatenate([[0], np.cumsum(sizes)]), coded.chunk(0).dictionary)


def squeeze(values: np.ndarray) -> bytes:
    """Small non-negative numbers as compressed planes of bytes."""
    planes = np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def expand(data: bytes) -> np.ndarray:
    """The inverse of ``squeeze``."""
    n = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 4 * n, codec="zstd"), np.uint8) if n else np.zeros(0, np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view("<u4").ravel()


def identity(part: pa.RecordBatch, key: str, words: Words) -> int:
    """A number for a block that depends on its rows alone."""
    seen = hashlib.blake2b(repr(part.column(key).to_pylist()).encode(), digest_size=8)
    seen.update(words.bounds.tobytes())
    seen.update(hash_words(words.distinct).tobytes())
    return int.from_bytes(seen.digest(), "little", signed=True)


def load_tokenizer(path: str):
    """The tokenizer in a file, without truncation and padding."""
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    return library


def worker_tokenizer(path: str):
    """The tokenizer in a file, loaded once per worker process.

    The library keeps a cache for every tokenizer ever loaded, so that one per
    group would fill the memory.
    """
    return kept("tokenizer", path, load_tokenizer)


def load_pieces(path: str) -> pa.Array:
    """The bytes of every id of a byte-level vocabulary."""
    with open(path, encoding="utf-8") as f:
        file = json.load(f)
    letters = byte_letters()
    table = {i: bytes(letters[c] for c in token) for token, i in file["model"]["vocab"].items()}
    table |= {t["id"]: t["content"].encode() for t in file["added_tokens"]}
    return pa.array([table.get(i, b"") for i in range(max(table) + 1)], pa.large_binary())


def encode(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", block_bytes: int = 24 << 20) -> DataFrame:
    """Encode every text with the byte-level vocabulary in the tokenizers file and decode it again.

    Returns per row the key, ``n_tokens``, ``ids`` (little-endian unsigned
    32-bit) and ``decoded``.  A null text is empty.  Repeated rows and null
    keys are rows like any other.

    ``docs`` is read twice and must give its rows in the same order both times,
    as a stored table does; otherwise the job fails with a message.
    """
    buckets = count_blocks(docs, text)

    def each_block(make: Callable[[pa.RecordBatch], pa.RecordBatch]) -> Callable:
        """Apply ``make`` block by block and give memory back in between, as idle workers keep what they hold."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in slices(batches, text, block_bytes):
                yield make(part)
                pa.default_memory_pool().release_unused()

        return run

    def words_out(part: pa.RecordBatch) -> pa.RecordBatch:
        words = block_words(part, text)
        bucket = (hash_words(words.distinct) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        heads = np.flatnonzero(np.diff(bucket[order], prepend=-1))
        stops = np.append(heads, len(order))
        return pa.RecordBatch.from_arrays(
            [pa.array(bucket[order[heads]], pa.int32()), pa.array([identity(part, key, words)] * len(heads), pa.int64()),
             pa.ListArray.from_arrays(pa.array(stops, pa.int32()), words.distinct.take(pa.array(order))),
             pa.array([squeeze(order[i:j]) for i, j in zip(stops, stops[1:], strict=False)], pa.binary())],
            ["bucket", "block", "words", "codes"])

    def encode_once(table: pa.Table) -> pa.Table:
        lists = one_array(table.column("words"))
        coded = lists.flatten().dictionary_encode()
        ids, counts = [], []
        library = worker_tokenizer(tokenizer)
        for at in range(0, len(coded.dictionary), 5_000):
            for found in library.encode_batch_fast(coded.dictionary.slice(at, 5_000).to_pylist(), add_special_tokens=False):
                counts.append(len(found.ids))
                ids += found.ids
        pa.default_memory_pool().release_unused()
        ids, counts, codes = np.array(ids, np.uint32), np.array(counts, np.int64), coded.indices.to_numpy()
        first, out = np.cumsum(counts) - counts, []
        bounds = np.concatenate([[0], np.cumsum(pa.compute.list_value_length(lists).to_numpy())])
        for i, j in zip(bounds, bounds[1:], strict=False):
            out.append((squeeze(counts[codes[i:j]]), squeeze(ids[spread(first[codes[i:j]], counts[codes[i:j]])])))
        return pa.table({"block": table.column("block"), "codes": table.column("codes"), "counts": pa.array([o[0] for o in out], pa.binary()),
                         "ids": pa.array([o[1] for o in out], pa.binary())})

    def texts_out(part: pa.RecordBatch) -> pa.RecordBatch:
        words = block_words(part, text)
        keys = pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column(key))
        return pa.RecordBatch.from_arrays([pa.array([identity(part, key, words)]), keys, pa.array([squeeze(np.diff(words.bounds))], pa.binary()),
                                           pa.array([squeeze(words.codes)], pa.binary())], ["block", "keys", "sizes", "codes"])

    def put_back(blocks: pa.Table, known: pa.Table) -> pa.Table:
        read = lambda name: np.concatenate([np.zeros(0, "<u4"), *(expand(x) for x in known.column(name).to_pylist())])
        codes, counts, ids, pieces, out = read("codes"), read("counts").astype(np.int64), read("ids"), kept("pieces", tokenizer, load_pieces), []
        size, first = np.full(int(codes.max(initial=0)) + 1, -1), np.zeros(int(codes.max(initial=0)) + 1, np.int64)
        size[codes], first[codes] = counts, np.cumsum(counts) - counts
        for keys, sizes, where in zip(blocks.column("keys"), blocks.column("sizes"), blocks.column("codes"), strict=True):
            where, bounds = expand(where.as_py()), np.concatenate([[0], np.cumsum(expand(sizes.as_py()), dtype=np.int64)])
            cuts = [0, *(np.flatnonzero(np.diff(bounds[1:] >> 19)) + 1).tolist(), len(bounds) - 1]  # about half a million words at a time
            for i, j in zip(cuts, cuts[1:], strict=False):
                some = where[bounds[i]:bounds[j]]
                if len(some) and (some.max() >= len(size) or (size[some] < 0).any()):
                    raise RuntimeError("the documents changed, or came in another order, between two reads")
                stream = ids[spread(first[some], size[some])]
                ends = np.concatenate([[0], np.cumsum(size[some])])[bounds[i:j + 1] - bounds[i]]
                decoded = pieces.take(pa.array(stream))
                at = np.frombuffer(decoded.buffers()[1], np.int64)[:len(stream) + 1][ends] if len(stream) else np.zeros(len(ends), np.int64)
                data = decoded.buffers()[2] if len(stream) else pa.py_buffer(b"")
                out.append(pa.table([
                    keys.values.slice(i, j - i), pa.array(np.diff(ends)),
                    pa.Array.from_buffers(pa.binary(), j - i, [None, pa.py_buffer((4 * ends).astype(np.int32)), pa.py_buffer(stream)]),
                    pa.Array.from_buffers(pa.string(), j - i, [None, pa.py_buffer(at.astype(np.int32)), data])],
                    [key, "n_tokens", "ids", "decoded"]))
        return pa.concat_tables(out) if out else pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.binary(), pa.string())], [key, "n_tokens", "ids", "decoded"])

    kind = docs.schema[key].dataType
    told = docs.select(key, text).mapInArrow(each_block(words_out), "bucket int, block long, words array<string>, codes binary") \
        .groupBy("bucket").applyInArrow(encode_once, "block long, codes binary, counts binary, ids binary")
    blocks = docs.select(key, text).mapInArrow(each_block(texts_out), T.StructType([
        T.StructField("block", T.LongType()), T.StructField("keys", T.ArrayType(kind)), T.StructField("sizes", T.BinaryType()),
        T.StructField("codes", T.BinaryType())]))
    added = T._parse_datatype_string("n_tokens long, ids binary, decoded string").fields
    return blocks.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(put_back, T.StructType([docs.schema[key], *added]))
