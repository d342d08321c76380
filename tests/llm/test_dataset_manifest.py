"""The Merkle manifest against a plain recursive version, on rows made up for the tests and on the documents."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from runway.llm.dataset_manifest import folded, merkle_manifest, row_digest, verified_documents


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """The root, and for each node its siblings before and after it at each level."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    runs = [nodes[i:i + 16] for i in range(0, len(nodes), 16)]
    root, above = tree([sha(*run) for run in runs])
    return root, [[(run[:i], run[i + 1:]), *up] for run, up in zip(runs, above) for i in range(len(run))]


def expected(rows):
    """{(source, position in it): (leaf, subroot, root, path)} of rows (doc_id, source, ...)."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    own = {s: sorted((r[0] is not None, r[0] or 0, leaf(*r)) for r in rows if r[1] == s) for s in sources}
    trees = {s: tree([x[2] for x in own[s]]) for s in sources}
    root, tops = tree([trees[s][0] for s in sources])
    return [(s, x[1] if x[0] else None, x[2], trees[s][0], root, path + top)
            for s, top in zip(sources, tops) for x, path in zip(own[s], trees[s][1])]


def flat(path):
    return [("".join(a), "".join(b)) for a, b in path]


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 2, None: 1}, {"a": 4700, None: 17, "b": 256, "": 16, "é": 1, "Z": 257}])
def test_paths_equal_a_recursive_tree_and_lead_to_the_root(spark, sizes):
    rows = [(i if i % 50 else None, source, f"text {i % 7}") for source, n in sizes.items() for i in range(n)]
    rows += rows[:1] * 40
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, source string, text string, key string")
    leaves = docs.select(F.col("source").alias("group"), "doc_id", row_digest(F.col("doc_id"), F.col("source"), F.col("text")).alias("digest"))
    found = merkle_manifest(leaves).withColumn("again", folded(F.col("digest"), F.col("path"))).collect()
    assert all(r.again == r.root for r in found)
    got = [(r.group, r.doc_id, r.digest.hex(), r.subroot.hex(), r.root.hex(), [(p.before.hex(), p.after.hex()) for p in r.path])
           for r in found]
    want = [(*r[:5], flat(r[5])) for r in expected(rows)]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_an_empty_table_has_no_rows(spark):
    leaves = spark.createDataFrame([], "group string, doc_id long, digest binary")
    assert merkle_manifest(leaves).count() == 0


def test_changed_documents_do_not_lead_to_the_root(spark, folder):
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet")
            .select("doc_id", "source", "lang", "n_chars", "text").collect()]
    found = verified_documents(spark, folder).collect()
    want = expected(rows)
    assert sorted((r.leaf, r.subroot, r.root, r.proof_sha256) for r in found) == sorted(
        (r[2], r[3], r[4], sha(*("".join(a + b) for a, b in r[5]))) for r in want)
    lower = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    changed = {leaf(*r) for r in rows if r[0] is not None and zlib.crc32(str(r[0]).encode()) % 5 == 0
               and (r[4] or "").translate(lower) != (r[4] or "")}
    assert changed and all(r.verified == (r.leaf not in changed) == (r.folded_root == r.root) for r in found)
