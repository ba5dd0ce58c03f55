"""The whole pipeline on made-up documents with odd rows, and its plan."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cohortlens.llm.repeated_passages import remove_repeated


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents: clean ones, an exact copy, a near copy, junk, a passage in two documents, nulls and repeated rows."""
    rng = random.Random(3)
    prose = lambda n: " ".join("".join(rng.choice("bcdfglmnprst") + rng.choice("aeiou") for _ in range(rng.randrange(1, 4))) for _ in range(n))
    texts = [prose(150) for _ in range(40)]
    passage = prose(60)
    rows = [*enumerate(texts), (50, texts[0]), (51, texts[1].replace(texts[1].split()[70], "other")), (52, "again and again " * 60), (53, None), (54, ""),
            (55, f"{prose(90)} {passage} {prose(20)}"), (56, f"{prose(80)} {passage} {prose(30)}"), (57, prose(20)), (3, texts[3]), (4, prose(120)), (None, prose(100)), (None, texts[6])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("doc_id", "text", "'en' AS lang", "'web' AS source", "length(text) AS n_chars")
    path = str(tmp_path_factory.mktemp("corpus"))
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_pipeline_keeps_clean_documents_once(spark, folder):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    packed = corpus_pipeline.run(spark, folder).collect()
    assert sorted({r.doc_id for r in packed if r.doc_id is not None}) == [*range(40), 55, 56]
    assert sum(r.doc_id is None for r in packed) == 1 and sum(r.doc_id == 3 for r in packed) == 1 and sum(r.doc_id == 4 for r in packed) == 2
    ids = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in packed}
    assert ids[0] == [*library.encode(docs[0], add_special_tokens=False).ids, 1]
    words = docs[56].split()
    assert ids[56] == [*library.encode(" ".join(words[:80] + words[140:]), add_special_tokens=False).ids, 1]


def test_pipeline_of_nothing(spark, folder, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").where(F.lit(False)).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_texts_are_shuffled_once(spark, folder, capsys):
    cut = remove_repeated(spark.read.parquet(f"{folder}/documents.parquet"))
    cut.collect()
    cut.explain()
    assert "ReusedExchange" in capsys.readouterr().out
