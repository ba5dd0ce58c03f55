"""Licences of files: notices, headers and whole licence texts, then inheritance from the nearest directory.

Texts are sparse TF-IDF vectors and are compared by cosine: every line with
short notices, and every run of words as long as a standard header or licence
text with that.  Versions and words like "lesser" or "later" must agree as
well, as they decide between licences that are otherwise worded alike.  A
licence found in a licence file also holds for the files below its directory
that carry no notice of their own; the nearest such directory counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.llm.tables import stored, unused
from cohortlens.llm.toxicity import EDGES
from cohortlens.llm.words import Words, one_array, slices, split_words

# Short notices by SPDX identifier.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-only", "This program is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0-only", "Licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0-only", "Licensed under the GNU Affero General Public License, version 3."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style 3-clause license."),
    ("BSD-2-Clause", "Use of this source code is governed by a BSD-style 2-clause license."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0 Universal."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("MIT", "MIT License"),
    ("MIT", "The MIT License (MIT)"),
    ("ISC", "ISC License"),
    ("Apache-2.0", "Apache License 2.0"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International Public License"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International Public License"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
]
# The GNU licences: SPDX name, the word that marks the kind, version and date.
GNU = [("GPL-2.0", "", "2", "June 1991"), ("GPL-3.0", "", "3", "29 June 2007"), ("LGPL-2.1", "Lesser", "2.1", "February 1999"),
       ("LGPL-3.0", "Lesser", "3", "29 June 2007"), ("AGPL-3.0", "Affero", "3", "19 November 2007")]
TEMPLATES += [(f"{name}-{which}", f"{start} under the GNU {kind} General Public License, version {version}{end}")
              for name, kind, version, _ in GNU for which, end in (("only", "."), ("or-later", " or later."))
              for start in ("Licensed", "This program is licensed", "This work is licensed")]
TEMPLATES += [(name, f"SPDX-License-Identifier: {name}") for name in sorted({n for n, _ in TEMPLATES})]
TEMPLATES += [(f"{name}-{which}", f"SPDX-License-Identifier: {name}{end}") for name, *_ in GNU for which, end in (("only", ""), ("or-later", "+"))]
# Words that decide between notices worded alike: a line has those of its template and no others.
DECISIVE = {"lesser", "affero", "later", "by-sa", "by-nc", "by-nd", "by-nc-sa", "by-nc-nd", "attribution-sharealike", "attribution-noncommercial",
            "attribution-noderivatives", "attribution-noncommercial-sharealike", "attribution-noncommercial-noderivatives"}
LICENCE_FILE = r"(?i)^(licen[sc]e|copying|notice)([._-].*)?$"


@dataclass(frozen=True)
class Passage:
    """A standard header or licence text, with words that a copy of it must have and must not have."""

    licence: str
    text: str
    needs: str
    bars: str = ""


def standard_passages() -> list[Passage]:
    """Headers of source files and whole licence texts."""
    out = [Passage("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
                   "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0", "apache license 2"),
           Passage("Apache-2.0", "Apache License Version 2.0, January 2004", "apache license 2"),
           Passage("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                   "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.", "mozilla license 2")]
    for name, kind, version, date in GNU:
        needs, bars = f"gnu public license {version} {kind.lower()}", " ".join({"lesser", "affero"} - {kind.lower()})
        start = f"it under the terms of the GNU {kind} General Public License"
        out += [Passage(f"{name}-or-later", f"{start} as published by the Free Software Foundation, either version {version} of the License, "
                        "or (at your option) any later version.", f"{needs} later", bars),
                Passage(f"{name}-only", f"{start} as published by the Free Software Foundation, version {version} of the License.", needs, f"{bars} later"),
                Passage(f"{name}-only", f"{start} version {version} as published by the Free Software Foundation.", needs, f"{bars} later"),
                Passage(f"{name}-only", f"GNU {kind} General Public License Version {version}, {date}", needs, f"{bars} later")]
    marks = {"Apache-2.0": ("apache license 2", ""), "BSD-2-Clause": ("redistribution binary", "endorse advertising"),
             "BSD-3-Clause": ("redistribution binary endorse", "advertising"), "CC0-1.0": ("cc0 waiver", ""), "GPL-2.0-only": ("gnu public license 2", ""),
             "GPL-3.0-only": ("gnu public license 3", "remotely"), "ISC": ("permission fee appear", ""), "LGPL-2.1-only": ("gnu lesser license 2.1", ""),
             "LGPL-3.0-only": ("gnu lesser license 3", ""), "MIT": ("permission granted charge", "advertising"), "MPL-2.0": ("mozilla license 2", ""),
             "Unlicense": ("unencumbered", "")}
    texts = {name: (Path(__file__).parent / "licence_texts" / f"{name}.txt").read_text("utf-8") for name in marks}
    # The Affero text is the GPL's but for one section, which alone speaks of users who interact remotely.
    affero = Passage("AGPL-3.0-only", texts["GPL-3.0-only"] + " remotely", "gnu affero license 3 remotely")
    return [*out, *(Passage(name, texts[name], *marks[name]) for name in marks), affero]


def notice_words(texts: pa.Array) -> Words:
    """Words in lower case, without signs and with versions written alike (``v3`` and ``3.0`` as ``3``)."""
    words = split_words(texts)
    plain = pc.utf8_ltrim(pc.utf8_trim(pc.utf8_lower(words.distinct), characters=EDGES.replace("+", "")), characters=EDGES)  # "GPL-2.0+" is not "GPL-2.0"
    coded = pc.replace_substring_regex(plain, r"^v?(\d+(?:\.[1-9]\d*)?)(?:\.0)*$", r"\1").dictionary_encode()
    codes = coded.indices.to_numpy()[words.codes] if len(words.codes) else words.codes
    keep = codes != pc.index(coded.dictionary, "").as_py()
    return Words(codes[keep], np.concatenate([[0], np.cumsum(keep)])[words.bounds], coded.dictionary)


def places(distinct: pa.Array, terms: pa.Array) -> np.ndarray:
    """The position of each word among ``terms``, or -1."""
    return pc.fill_null(pc.index_in(distinct, value_set=terms), -1).to_numpy(zero_copy_only=False)


def lines_of(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The row of each line and the lines."""
    lists = pc.split_pattern(pc.fill_null(one_array(texts), ""), "\n")
    return np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy()), lists.flatten()


def term_counts(lines: pa.Array, terms: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Line, template term (or -1) and frequency of each distinct word of each line."""
    words = notice_words(lines)
    width = max(len(words.distinct), 1)
    pairs, often = np.unique(words.rows().astype(np.int64) * width + words.codes, return_counts=True)
    line, code = np.divmod(pairs, width)
    return line, places(words.distinct, terms)[code] if len(code) else code, often


class PassageFinder:
    """Finds the runs of words most like given passages; frequencies are damped, so that common words do not outweigh the others."""

    def __init__(self, passages: list[Passage], terms: pa.Array, idf: np.ndarray, rare: float, least: float):
        self.terms, self.least, self.idf = terms, least, np.append(idf, rare)  # the last place is for words that are no terms
        words = notice_words(pa.array([p.text for p in passages], pa.string()))
        codes = places(words.distinct, terms)[words.codes]
        self.sizes = np.diff(words.bounds)
        self.vectors = []
        for i, j in zip(words.bounds, words.bounds[1:], strict=False):
            often = np.bincount(codes[i:j], minlength=len(terms) + 1)
            vector = np.where(often > 0, 1 + np.log(np.maximum(often, 1)), 0) * self.idf
            self.vectors.append((vector, float(np.sqrt((vector ** 2).sum())), float((often * vector * self.idf).sum())))
        self.needs, self.bars = ([places(pa.array(getattr(p, k).split(), pa.string()), terms) for p in passages] for k in ("needs", "bars"))

    def find(self, texts: pa.Array) -> Iterator[tuple[int, int, float]]:
        """Row, passage and cosine of every passage that a text holds."""
        words = notice_words(texts)
        if not len(words.codes):
            return
        term = places(words.distinct, self.terms)[words.codes]
        wanted = np.unique(np.concatenate(self.needs))
        at = np.flatnonzero(np.isin(term, wanted))
        held = np.zeros((len(words.bounds) - 1, len(wanted)), bool)
        held[words.rows()[at], np.searchsorted(wanted, term[at])] = True
        for number, needs in enumerate(self.needs):
            for row in np.flatnonzero(held[:, np.searchsorted(wanted, needs)].all(1)).tolist():
                part = slice(words.bounds[row], words.bounds[row + 1])
                score = self.likeness(words.codes[part], term[part], number)
                if score >= self.least:
                    yield row, number, score

    def likeness(self, codes: np.ndarray, term: np.ndarray, number: int) -> float:
        """The cosine of the passage and the first good run of words, most common weight first, or 0.

        Only the best start of every stretch of half the passage's length is
        looked at, once, so the time grows with the length of the text.
        """
        (vector, norm, full), size = self.vectors[number], int(self.sizes[number])
        starts = np.arange(max(len(codes) - size, 0) + 1)
        within = lambda values, reach: np.concatenate([[0], np.cumsum(values)])[np.minimum(starts + reach, len(codes))] - np.concatenate([[0], np.cumsum(values)])[starts]
        common = within((vector * self.idf)[term], size)
        stretch = max(size // 2, 1)
        padded = np.concatenate([common, np.full(-len(common) % stretch, -1.0)]).reshape(-1, stretch)
        peaks = padded.argmax(1) + np.arange(len(padded)) * stretch
        peaks = peaks[common[peaks] >= full / 2]
        for needed in self.needs[number]:
            peaks = peaks[within(term == needed, size)[peaks] > 0]
        for barred in self.bars[number]:
            peaks = peaks[within(term == barred, size + 15)[peaks] == 0]
        for at in peaks[np.argsort(-common[peaks], kind="stable")].tolist():
            _, first, often = np.unique(codes[at:at + size], return_index=True, return_counts=True)
            inside = term[at:at + size][first]
            weight = (1 + np.log(often)) * self.idf[inside]
            score = float((weight * vector[inside]).sum() / norm / np.sqrt((weight ** 2).sum()))
            if score >= self.least:
                return score
        return 0.0


def match_notices(files: DataFrame, templates: list[tuple[str, str]], passages: list[Passage], path: str, text: str, least: float) -> DataFrame:
    """Add ``licence`` and ``score`` of the line or run of words most like a template, or nulls below ``least``.

    A long licence text comes before the notices in it, as it may show how to
    write some.  Inverse document frequencies of the template terms come from
    all files.
    """
    notices = pa.array([t for _, t in templates], pa.string())
    terms = pa.array(sorted({*notice_words(notices).distinct.to_pylist(), *DECISIVE} - {""}), pa.string())
    n_short = len(terms)
    others = {*notice_words(pa.array([p.text for p in passages], pa.string())).distinct.to_pylist(), *" ".join(f"{p.needs} {p.bars}" for p in passages).split()}
    every = pa.array([*terms.to_pylist(), *sorted(others - {"", *terms.to_pylist()})], pa.string())
    names = pa.array([*(n for n, _ in templates), *(p.licence for p in passages)], pa.string())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text, 16 << 20):
            words = notice_words(part.column(text))
            term = places(words.distinct, every)
            at = np.flatnonzero(term[words.codes] >= 0) if len(words.codes) else np.zeros(0, np.int64)
            pairs = np.unique(words.rows()[at].astype(np.int64) * len(every) + term[words.codes[at]])
            found = np.bincount(pairs % len(every), minlength=len(every))
            yield pa.RecordBatch.from_arrays([pa.array([*range(-1, len(every))]), pa.array([part.num_rows, *found.tolist()])], ["term", "n"])

    totals = {r.term: r.n for r in files.select(text).mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    n_files = totals.get(-1, 0)
    all_idf = np.log((1 + n_files) / (1 + np.array([totals.get(i, 0) for i in range(len(every))]))) + 1
    idf, rare = all_idf[:n_short], np.log(1 + n_files) + 1
    line, term, often = term_counts(notices, terms)
    weights = np.zeros((len(notices), n_short))
    weights[line, term] = often * idf[term]
    # What decides: of versions, those of the template must be in the line; of the other words, exactly those of the template.
    version = np.array([bool(re.match(r"\d", t)) for t in terms.to_pylist()])
    decisive = np.array([t in DECISIVE for t in terms.to_pylist()])
    needs = ((weights > 0) & (version | decisive)).astype(float)
    bars = ((weights == 0) & decisive).astype(float)
    weights /= np.sqrt((weights ** 2).sum(1, keepdims=True))
    finder = PassageFinder(passages, every, all_idf, rare, least) if passages else None
    fields = [f for f in files.schema.fields if f.name != text]

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text, 8 << 20):
            row, lines = lines_of(part.column(text))
            line, term, often = term_counts(lines, terms)
            weight = often * np.where(term >= 0, idf[term], rare)
            norm, known = (np.bincount(line[m], weight[m] ** 2, len(lines)) for m in (slice(None), term >= 0))
            hopeful = (known > 0) & (known >= least ** 2 * norm)  # the cosine is at most sqrt(known / norm)
            place = np.cumsum(hopeful) - 1
            use = (term >= 0) & hopeful[line]
            vectors = np.zeros((int(hopeful.sum()), n_short))
            vectors[place[line[use]], term[use]] = weight[use]
            has = (vectors > 0).astype(float)
            cosine = vectors @ weights.T / np.sqrt(norm[hopeful])[:, None] * ((has @ needs.T >= needs.sum(1)) & (has @ bars.T == 0))
            best, score = np.full(part.num_rows, -1), np.zeros(part.num_rows)
            if len(cosine):
                top, of = cosine.max(1), row[hopeful]
                order = np.lexsort((np.arange(len(top)), -top, of))
                heads = order[np.flatnonzero(np.diff(of[order], prepend=-1))]
                good = heads[top[heads] >= least]
                best[of[good]], score[of[good]] = cosine[good].argmax(1), top[good]
            long = np.zeros(part.num_rows, bool)
            for i, number, likeness in finder.find(part.column(text)) if finder else ():
                whole = bool(finder.sizes[number] > 500)
                if (whole, likeness) > (long[i], score[i]):
                    best[i], score[i], long[i] = len(notices) + number, likeness, whole
            none = best < 0
            yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in fields), names.take(pa.array(best, mask=none)), pa.array(score.round(9), mask=none)],
                                             [*(f.name for f in fields), "licence", "score"])

    return files.mapInArrow(match, T.StructType([*fields, *T._parse_datatype_string("licence string, score double").fields]))


def scan_licences(files: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, path: str = "path", text: str = "text",
                  least: float = 0.8, passages: list[Passage] | None = None) -> DataFrame:
    """The licence of every file, its own or that of the nearest directory above.

    Keeps every row and all columns but the text.  Added (or replaced):
    ``licence``, ``score`` (cosine of the best match), ``origin`` (``notice``,
    ``directory`` or null) and ``licence_dir``, the directory it comes from.

    ``templates`` are one-line notices, ``passages`` headers and licence texts
    (the standard ones if not given).

    A file's own notice comes first.  Directories pass on the licence of their
    licence file (LICENSE, COPYING or NOTICE, with any ending); of several, the
    best score, then the first name counts.  The top directory is empty for
    relative paths and ``/`` for absolute ones.  Null texts have no notice; null
    paths inherit nothing.
    """
    files = files.drop("licence", "score", "origin", "licence_dir")
    own_dir, up = unused(files, "dir", "up")
    seen = stored(match_notices(files, templates, standard_passages() if passages is None else passages, path, text, least)
                  .withColumn(own_dir, F.when(F.col(path).rlike("^/[^/]*$"), "/").otherwise(F.regexp_extract(path, r"^(.*)/[^/]*$", 1))), "notices")
    given = seen.where(F.col("licence").isNotNull() & F.element_at(F.split(path, "/"), -1).rlike(LICENCE_FILE)) \
        .groupBy(F.col(own_dir).alias("licence_dir")).agg(F.min_by("licence", F.struct(-F.col("score"), "licence")).alias("passed"))
    steps = F.split(own_dir, "/")
    top = F.array(F.when(F.col(own_dir).startswith("/"), "/").otherwise(""))
    below = F.filter(F.transform(F.sequence(F.lit(1), F.size(steps)), lambda i: F.array_join(F.slice(steps, 1, i), "/")), lambda d: d != "")
    above = seen.where(F.col(own_dir).isNotNull()).select(own_dir).distinct() \
        .select(own_dir, F.explode(F.array_union(top, below)).alias("licence_dir"))
    nearest = stored(above.join(given, "licence_dir").groupBy(own_dir).agg(F.max_by(F.struct("licence_dir", "passed"), F.length("licence_dir")).alias(up)),
                     "directories")
    own = F.col("licence").isNotNull()
    return seen.join(nearest, own_dir, "left").select(
        *[c for c in seen.columns if c not in ("licence", own_dir)],
        F.coalesce("licence", f"{up}.passed").alias("licence"),
        F.when(own, "notice").when(F.col(up).isNotNull(), "directory").alias("origin"),
        F.when(own, F.col(own_dir)).otherwise(F.col(f"{up}.licence_dir")).alias("licence_dir"))
