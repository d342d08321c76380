"""Groups of near-duplicate texts, found with an LSH forest and confirmed on whole shingle sets.

Each text becomes its set of distinct five-word shingles and a MinHash signature
of that set. Texts with equal sets are one node. A tree of the forest is one
order: nodes sorted by a few signature values in a fixed random arrangement. The
candidates of a node are its neighbours in each order, which share the longest
prefix with it: in a crowded region that prefix is long, in an empty one short,
so the depth follows the density and the number of candidates stays linear in
the number of texts. Candidates whose signatures agree enough are compared on
their whole sets; links that hold join nodes into components.

Neighbours in one order can hide each other inside a large group of similar
texts, and signatures are estimates. An exact join on rare shingles therefore
looks for links that are still missing between different components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.llm.graph import connected_components
from runway.llm.ngram_join import links_between_sets
from runway.llm.shingles import set_number, shingle_sets
from runway.llm.stored import stored
from runway.llm.words import blocks
from runway.sources.tables import Tables

SIGNATURE = 96
ORDER_VALUES = 8
ORDERS, REACH, COMPARED_VALUES = 24, 1, 40
MIN_PREFIX = 2
FILTER_BUCKETS = 1 << 20

_random = np.random.default_rng(7)
_FLIP = _random.integers(0, 2**32, (SIGNATURE, 1), dtype=np.uint32)
_FACTOR = _random.integers(0, 2**32, (SIGNATURE, 1), dtype=np.uint32) | np.uint32(1)
_CHUNK = 16_384


def signature(shingles: np.ndarray) -> np.ndarray:
    """The MinHash signature of a set: the smallest value under each of ``SIGNATURE`` hash functions."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(SIGNATURE, 2**32 - 1, dtype=np.uint32)
    for i in range(0, len(values), _CHUNK):
        np.minimum(least, ((values[i:i + _CHUNK] ^ _FLIP) * _FACTOR).min(axis=1), out=least)
    return least


def _binary(rows: np.ndarray) -> pa.Array:
    """Rows of a two-dimensional array as fixed-length byte strings."""
    rows = np.ascontiguousarray(rows)
    width = rows.shape[1] * rows.itemsize
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * width
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(rows)])


def _rows(column: pa.Array, dtype: str) -> np.ndarray:
    """Fixed-length byte strings as the rows of a two-dimensional array."""
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int32)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data.view(dtype).reshape(len(column), -1)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(2)):
            sizes, nodes, signatures = [], [], []
            for shingles in shingle_sets(block):
                sizes.append(len(shingles))
                nodes.append(set_number(shingles) if len(shingles) else None)
                signatures.append(signature(shingles))
            part = batch.slice(block.first, len(block))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                 _binary(np.array(signatures))], ["doc_id", "text_key", "n_shingles", "node", "signature"])


def _with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(1)):
            sets = [s.view(np.int64) for s in shingle_sets(block)]
            offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(block.first, len(block)),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(sets)))], ["node", "shingles"])


def _arrange(orders: int, compared: int):
    """Rows (place, node, sketch) of each node in each order; the place begins with the order's number.

    The sketch keeps the lowest byte of each compared value. Equal values stay equal,
    and different ones look equal once in 256 cases.
    """
    picks = [np.random.default_rng(1000 + i).permutation(SIGNATURE)[:ORDER_VALUES] for i in range(orders)]

    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            values = _rows(batch.column(1), "<u4").astype(">u2")
            sketch = _binary(values[:, :compared].astype(np.uint8))
            for i, pick in enumerate(picks):
                place = np.column_stack([np.full(len(batch), i, dtype=">u2"), values[:, pick]])
                yield pa.RecordBatch.from_arrays([_binary(place), batch.column(0), sketch], ["place", "node", "sketch"])
    return arrange


def _neighbours(reach: int, agreement: float):
    """Pairs of nodes within ``reach`` places that share a prefix and agree enough.

    All neighbours are compared by their signatures, and every one that agrees enough goes on to be confirmed.
    """
    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail = None
        for batch in batches:
            if not len(batch):
                continue
            new = _rows(batch.column(0), ">u2"), batch.column(1).to_numpy(), _rows(batch.column(2), "u1")
            seen = 0 if tail is None else len(tail[0])
            place, node, sketch = new if tail is None else (np.concatenate(x) for x in zip(tail, new))
            pairs = [np.empty((0, 2), np.int64)]
            for step in range(1, min(reach, len(place) - 1) + 1):
                same = (place[step:, :MIN_PREFIX + 1] == place[:-step, :MIN_PREFIX + 1]).all(axis=1)
                same[:max(seen - step, 0)] = False
                at = np.flatnonzero(same)
                at = at[(sketch[at] == sketch[at + step]).mean(axis=1) >= agreement]
                pairs.append(np.column_stack([node[at], node[at + step]]))
            found = np.sort(np.concatenate(pairs), axis=1)
            tail = place[-reach:], node[-reach:], sketch[-reach:]
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])
    return neighbours


def _candidates(nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of the nodes (node, signature) that may reach the threshold.

    The share of equal signature values estimates the similarity; pairs more than four
    standard deviations below the threshold are left out.
    """
    least = percent / 100 - 4 * (percent / 100 * (1 - percent / 100) / COMPARED_VALUES) ** 0.5
    places = nodes.select("node", "signature").mapInArrow(_arrange(ORDERS, COMPARED_VALUES),
                                                          "place binary, node long, sketch binary")
    return stored(places.repartitionByRange("place", "node").sortWithinPartitions("place", "node")
                  .mapInArrow(_neighbours(REACH, least), "a long, b long").distinct(), "candidates")


def _among(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows whose columns may occur in ``keys``, which has the same columns, without shuffling the rows.

    Only hash buckets of the keys are broadcast, a million numbers at most. Some
    other rows remain; with very many keys all do, and an exact join follows in any case.
    """
    def bucket(names: list[str]):
        return F.pmod(F.xxhash64(*names), F.lit(FILTER_BUCKETS)).alias("bucket")

    buckets = keys.select(bucket(keys.columns)).distinct()
    return rows.withColumn("bucket", bucket(keys.columns)).join(F.broadcast(buckets), "bucket", "left_semi").drop("bucket")


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("a").alias("node")).union(pairs.select("b"))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole sets have at least ``percent`` of their union in common."""
    sets = _among(sets, _ends(pairs))
    both = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    both = both.select("a", "b", shared.alias("shared"), (F.size("set_a") + F.size("set_b")).alias("total"))
    return both.where(F.lit(100) * F.col("shared") >= F.lit(percent) * (F.col("total") - F.col("shared"))).select("a", "b")


def _sets(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, shingles) of the nodes, from the text that each was taken from."""
    own = nodes.select(F.col("doc_id").alias("own_id"), F.col("text_key").alias("own_key"), "node")
    return stored(_among(texts, nodes.select("doc_id", "text_key"))
                  .join(own, F.col("doc_id").eqNullSafe(F.col("own_id")) & (F.col("text_key") == F.col("own_key")))
                  .select("node", "text").mapInArrow(_with_sets, "node long, shingles array<long>"), "involved-sets")


def _labelled(docs: DataFrame, id_column: str, text_column: str, percent: int) -> DataFrame:
    """Per row of ``docs``: doc_id, text_key, n_shingles and component, the name of a set of shingles or NULL."""
    texts = docs.select(F.col(f"`{id_column}`").cast("long").alias("doc_id"),
                        F.col(f"`{text_column}`").alias("text")).select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    described = stored(texts.mapInArrow(
        _describe, "doc_id long, text_key long, n_shingles long, node long, signature binary"), "text-sets")
    nodes = stored(described.where("n_shingles > 0").select("node", "signature", "doc_id", "text_key")
                   .dropDuplicates(["node"]), "distinct-sets")

    candidates = _candidates(nodes, percent)
    involved = _among(nodes, _ends(candidates)).join(_ends(candidates).distinct(), "node", "left_semi")
    links = stored(_confirmed(candidates, _sets(texts, involved), percent), "links")
    missing = links_between_sets(texts.select("text"), described.agg(F.sum("n_shingles")).first()[0] or 0, percent,
                                 connected_components(links))
    return (described.drop("signature").join(connected_components(links.union(missing)), "node", "left")
            .withColumn("component", F.coalesce("component", "node")).drop("node"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    percent: int = 75) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles, component_id and whether the row is kept.

    Texts are linked when the intersection of their shingle sets is at least
    ``percent`` % of the union; a text of fewer than five words is one shingle.
    ``component_id`` is the smallest id in the connected component and ``kept``
    marks it. NULL texts and texts without words have no shingles and are linked
    with nothing. Repeated rows and ids are judged by their own texts and keep
    their rows; a NULL id is never the smallest, and a component of NULL ids
    only has a NULL ``component_id`` and keeps its rows. Other columns are ignored.
    """
    labelled = _labelled(docs, id_column, text_column, percent)
    smallest = labelled.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    alone = F.col("n_shingles") == 0
    return (labelled.join(smallest, "component", "left")
            .withColumn("component_id", F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")))
            .select("doc_id", "n_shingles", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def without_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                            percent: int = 75) -> DataFrame:
    """The rows of ``docs`` with one row of each component, and all rows without shingles.

    The row with the smallest id stays, a NULL id being the largest. Rows are told apart by
    id and text, so one id may have several texts; of equal ones any single row stays.
    """
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    rows = stored(_labelled(docs, id_column, text_column, percent).where("n_shingles > 0")
                  .select("component", key.alias("key")), "labelled-rows")
    first = rows.groupBy("component").agg(F.min("key").alias("first"))
    dropped = rows.join(first, "component").where("key != first").select("key").distinct()
    repeated = rows.groupBy("key").count().where("count > 1").select("key")

    doc_id = F.col(f"`{id_column}`").cast("long")
    keyed = docs.select(F.struct(*(f"`{c}`" for c in docs.columns)).alias("row"), F.struct(
        doc_id.isNull().alias("no_id"), doc_id.alias("doc_id"), F.xxhash64(f"`{text_column}`").alias("text_key")).alias("key"))
    kept = keyed.join(dropped.hint("shuffle_hash"), "key", "left_anti")
    if not repeated.isEmpty():
        several = kept.join(repeated, "key", "left_semi").select("row", "key")
        kept = kept.join(repeated, "key", "left_anti").select("row", "key").union(several.dropDuplicates(["key"]))
    return kept.select("row.*")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups over the ``documents`` table."""
    return near_duplicates(Tables(spark, folder).read("documents"))
