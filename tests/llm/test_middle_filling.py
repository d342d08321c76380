"""Fill-in-the-middle texts against a plain walk over the units, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from runway.llm.middle_filling import middle_last, middle_last_documents, restored

TEXTS = [None, "", " ", "\n\t ", "one", " one  two\nthree ", "a<P>b c d", "<S", "x <M", "é ü ß 漢字 \U0001f600 end",
         "no\x0bbreak \x1c here", "word " * 3000, "\n" * 500 + "x", "<<P <S < P> ends with <"]


def walked(doc_id, text):
    """The same transformation, one unit at a time."""
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    assert "".join(units) == text
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 50:
        return doc_id, len(units), "plain", None, None, text
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if h4 % 100 < 80:
        return doc_id, len(units), "spm", len(prefix), len(middle), "<S>" + suffix + "<P>" + prefix + "<M>" + middle
    return doc_id, len(units), "psm", len(prefix), len(middle), "<P>" + prefix + "<S>" + suffix + "<M>" + middle


def test_outputs_equal_a_plain_walk_and_can_be_undone(spark):
    rows = [(i * 100 + k, text) for i, text in enumerate(TEXTS) for k in range(12)]
    rows += [(None, "a b c"), (None, None), (5, "a b c"), (5, "a b c")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, output string")
    found = middle_last(docs).withColumn("restored", restored(F.col("output"), F.col("form"))).collect()
    assert sorted((tuple(r)[:6] for r in found), key=repr) == sorted((walked(*r) for r in rows), key=repr)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert sorted(((r.doc_id, r.restored) for r in found), key=repr) == sorted(((i, t or "") for i, t in rows), key=repr)
    assert middle_last(docs.limit(0)).count() == 0


def test_documents_are_restored(spark, folder):
    found = middle_last_documents(spark, folder)
    texts = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("restored_sha256"))
    assert found.count() == texts.count()
    assert found.select("doc_id", "restored_sha256").exceptAll(texts).isEmpty()
