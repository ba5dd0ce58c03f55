"""Byte-pair encoding of many words at once with the vocabulary of a tokenizer file.

The tokenizers library spends most of its time in the merges of unfamiliar
words.  ``WordEncoder`` runs the same merges in tiktoken's engine, which is
several times faster, for words of plain Latin letters, digits and signs; any
other word goes to the tokenizers library itself.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pyarrow as pa

from cohortlens.llm.worker import kept

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

END = "\x00"
BETWEEN = "\n"
# Letters whose lower-case form is one letter and that compose with nothing in these words.
LETTERS = "a-zß-öø-ÿ"
PLAIN = re.compile(r"[!-~À-ÖØ-öø-ÿ\n]*")
PIECES = re.compile(rf"\n|'(?:s|t|re|ve|m|ll|d)|[{LETTERS}]+|[0-9]|[^\n{LETTERS}0-9]+")


def byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordEncoder:
    """Ids of words that white space separates, for a lower-casing vocabulary with word ends.

    A word's ids depend on the word alone, so a text's ids are those of its
    words in order.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.exact = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            vocab = json.load(f)["model"]["vocab"]
        letters = byte_letters()
        ranks = {}
        for token, i in vocab.items():
            ends = token.endswith("</w>")
            ranks[bytes(letters[c] for c in (token[:-4] if ends else token)) + b"\x00" * ends] = i
        self.between = max(vocab.values()) + 1
        ranks[BETWEEN.encode() + b"\x00"] = self.between
        self.fast = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, word after word, and the number of ids of each word."""
        listed = words.to_pylist()
        plain = np.fromiter((PLAIN.fullmatch(w) is not None and "<|" not in w for w in listed), bool, len(listed))
        text = BETWEEN.join(w for w, p in zip(listed, plain, strict=True) if p).lower() + BETWEEN if plain.any() else ""
        ids = self.fast.encode_to_numpy(END.join([*PIECES.findall(text), ""])) if text else np.zeros(0, np.uint32)
        stops = np.flatnonzero(ids == self.between)
        counts = np.zeros(len(listed), np.int64)
        counts[plain] = np.diff(stops, prepend=-1) - 1
        ids = ids[ids != self.between]
        if plain.all():
            return ids.astype(np.uint32), counts
        others = self.exact.encode_batch_fast([listed[i] for i in np.flatnonzero(~plain)], add_special_tokens=False)
        parts = np.split(ids, np.cumsum(counts[plain])[:-1]) if plain.any() else []
        merged: list = [None] * len(listed)
        for i, part in zip(np.flatnonzero(plain), parts, strict=True):
            merged[i] = part
        for i, other in zip(np.flatnonzero(~plain), others, strict=True):
            merged[i] = np.array(other.ids, np.uint32)
        return np.concatenate(merged).astype(np.uint32), np.array([len(x) for x in merged])


def word_encoder(path: str) -> WordEncoder:
    """The encoder for a vocabulary file, loaded once per worker process."""
    return kept("word encoder", path, WordEncoder)
