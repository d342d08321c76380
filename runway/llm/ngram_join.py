"""Exact similarity join of texts on their word n-grams, with rare n-grams first.

Two sets that reach the threshold must meet on one of their few rarest n-grams, so only
these prefixes are joined. Rarity is counted over all texts: n-grams are dealt out
by ranges of their hashes, and each range sends back those that several texts have.
A text with too many n-grams of its own can't reach the threshold with any other
and drops out at once.

What meets on a prefix n-gram, with sizes that fit, is hung under one text per n-gram
and size band. That gives clusters outside which no link exists, without listing
pairs. Inside a cluster, or two blocks of a large one, texts are joined on their
prefixes; length, positional and suffix filters leave few pairs, and each of
these is verified once on the whole sets. Links inside a group that is already
connected are not looked for, so the number of links is below the number of texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.llm.graph import connected_components
from runway.llm.shingles import set_number, shingle_sets
from runway.llm.stored import stored
from runway.llm.words import blocks, mix
from runway.sources.tables import Tables

PERCENT = 80
HELD_SHINGLES = 2_000_000
BLOCK_SHINGLES = 400_000
SKETCH_WORDS = 16


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(1)):
            sets = [(len(s), set_number(s) if len(s) else None) for s in shingle_sets(block)]
            sizes, nodes = zip(*sets)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(block.first, len(block)), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64())],
                ["doc_id", "n_shingles", "node"])


def _lists(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), pa.array(values))


def _dealt(part: np.ndarray, nodes: np.ndarray, sizes: np.ndarray, owner: np.ndarray, *values: np.ndarray) -> pa.Table:
    """One row for each part: the sets with shingles there, and the values of these shingles.

    ``part``, ``owner`` (an index into ``nodes`` and ``sizes``) and ``values`` have one element for each shingle.
    """
    order = np.argsort(part, kind="stable")
    part, owner = part[order], owner[order]
    runs = np.flatnonzero(np.append(True, (part[1:] != part[:-1]) | (owner[1:] != owner[:-1]))[:len(part)])
    counts = np.diff(np.append(runs, len(part))).astype(np.int32)
    filled, first, sets = np.unique(part[runs], return_index=True, return_counts=True)
    bounds = np.append(runs[first], len(part))
    packed = [pa.Array.from_buffers(pa.binary(), len(filled), [None, pa.py_buffer((bounds * v.itemsize).astype(np.int32)),
                                                               pa.py_buffer(v[order])]) for v in values]
    return pa.table([pa.array(filled, pa.int32()), _lists(nodes[owner[runs]], sets), _lists(sizes[owner[runs]], sets),
                     _lists(counts, sets), *packed], ["range", "nodes", "sizes", "counts", "shingles", "sets"][:4 + len(packed)])


def _gathered(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """The dealt rows of one part: sets, their sizes, how many shingles each has here, and the values of all shingles."""
    def flat(name: str) -> np.ndarray:
        return table[name].combine_chunks().flatten().to_numpy()

    def unpacked(name: str, kind: type) -> np.ndarray:
        return np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in table[name]])

    return flat("nodes"), flat("sizes"), flat("counts"), [
        unpacked(name, kind) for name, kind in (("shingles", np.uint64), ("sets", np.int32)) if name in table.column_names]


def _range_of(hashes: np.ndarray, ranges: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int32)


def _deal(ranges: int):
    """Shingles, dealt out by their own hashes."""
    def dealt(sets: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        sizes, shingles = np.array([len(s) for s in sets.values()], np.int32), np.concatenate(list(sets.values()))
        yield from _dealt(_range_of(shingles, ranges), np.array(list(sets), np.int64), sizes,
                          np.repeat(np.arange(len(sets), dtype=np.int32), sizes), shingles).to_batches()

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets: dict[int, np.ndarray] = {}
        held = 0
        for batch in batches:
            for block in blocks(batch.column(0)):
                for shingles in shingle_sets(block):
                    if len(shingles) and (node := int(set_number(shingles))) not in sets:
                        sets[node] = shingles
                        held += len(shingles)
                if held >= HELD_SHINGLES:
                    yield from dealt(sets)
                    sets, held = {}, 0
        if sets:
            yield from dealt(sets)
    return deal


def _shared(ranges: int):
    """Of the shingles of one range: those that several sets have, and how many, dealt out by the hashes of the sets."""
    def shared(table: pa.Table) -> pa.Table:
        nodes, sizes, counts, (shingles,) = _gathered(table)
        nodes, first, own = np.unique(nodes, return_index=True, return_inverse=True)
        once = np.zeros(len(counts), bool)
        once[first] = True
        owner, once = np.repeat(own.astype(np.int32), counts), np.repeat(once, counts)
        shingles, owner = shingles[once], owner[once]
        order = np.argsort(shingles)
        shingles, owner = shingles[order], owner[order]
        runs = np.flatnonzero(np.append(True, shingles[1:] != shingles[:-1]))
        sets = np.diff(np.append(runs, len(shingles)))
        sets = np.repeat(sets, sets).astype(np.int32)
        several = np.flatnonzero(sets > 1)
        several = several[np.argsort(owner[several], kind="stable")]
        part = _range_of(mix(nodes.view(np.uint64)), ranges)[owner[several]]
        return _dealt(part, nodes, sizes[first], owner[several], shingles[several], sets[several])
    return shared


def _able(percent: int):
    """Of the sets of one part: those that can reach the threshold, with their shared shingles, the rarest first."""
    def able(table: pa.Table) -> pa.Table:
        nodes, sizes, counts, (shingles, sets) = _gathered(table)
        nodes, first, own = np.unique(nodes, return_index=True, return_inverse=True)
        sizes = sizes[first]
        enough = 100 * np.bincount(own, counts, len(nodes)) >= percent * sizes.astype(np.int64)
        owner = np.repeat(own, counts)
        kept = np.flatnonzero(enough[owner])
        kept = kept[np.lexsort((shingles[kept], sets[kept], owner[kept]))]
        return pa.table([pa.array(nodes[enough]), pa.array(sizes[enough]),
                         _lists(shingles[kept].view(np.int64), np.bincount(owner[kept], minlength=len(nodes))[enough])],
                        ["node", "size", "shingles"])
    return able


def _joined(percent: int):
    """Links (a, b) among the sets of a block, or between two blocks, that connect all that are linked.

    Sets with the same ``known`` group are connected already.
    """
    def joined(table: pa.Table) -> pa.Table:
        table = table.take(pc.sort_indices(table, [("size", "ascending"), ("node", "ascending")]))
        lists = table["shingles"].combine_chunks()
        lengths = lists.value_lengths().to_numpy().astype(np.int64)
        names, size, block = (table[c].to_numpy() for c in ("node", "size", "block"))
        size = size.astype(np.int64)
        bounds = np.concatenate([[0], np.cumsum(lengths)])
        hashes = lists.flatten().to_numpy().view(np.uint64)
        _, ids = np.unique(hashes, return_inverse=True)
        owner = np.repeat(np.arange(len(names)), lengths)
        alone = size - lengths
        place = np.arange(len(ids)) - bounds[owner] + alone[owner] + 1

        sketch = np.zeros((len(names), SKETCH_WORDS), np.uint64)
        bit = hashes % np.uint64(64 * SKETCH_WORDS)
        np.bitwise_xor.at(sketch, (owner, (bit >> np.uint64(6)).astype(np.int64)), np.uint64(1) << (bit & np.uint64(63)))

        indexed = np.flatnonzero((100 + percent) * (size[owner] - place + 1) >= 2 * percent * size[owner])
        indexed = indexed[np.argsort(ids[indexed], kind="stable")]
        starts = np.searchsorted(ids[indexed], np.arange(len(ids) + 1))
        prefix = bounds[:-1] + np.clip(size - -(-percent * size // 100) + 1 - alone, 0, lengths)

        group = np.unique(table["known"].to_numpy(), return_inverse=True)[1]
        shares, links = np.zeros(len(ids) + 1, bool), []
        for j in range(len(names)):
            own = ids[bounds[j]:prefix[j]]
            meets = starts[own + 1] - starts[own]
            at = indexed[np.repeat(starts[own] - np.cumsum(meets) + meets, meets) + np.arange(meets.sum())]
            here = np.repeat(place[bounds[j]:prefix[j]], meets)
            i = owner[at]
            fits = (i < j) & (group[i] != group[j]) & (100 * size[i] >= percent * size[j])
            if block[0] >= 0:
                fits &= block[i] != block[j]
            at, here, i = at[fits], here[fits], i[fits]
            if not len(i):
                continue
            i, first = np.unique(i, return_index=True)
            needed = -(-percent * (size[i] + size[j]) // (100 + percent))
            near = np.minimum(size[i] - place[at[first]], size[j] - here[first]) + 1 >= needed
            i, needed = i[near], needed[near]
            apart = alone[i] + alone[j] + np.bitwise_count(sketch[i] ^ sketch[j]).sum(axis=1, dtype=np.int64)
            i = i[apart <= size[i] + size[j] - 2 * needed]
            if not len(i):
                continue
            shares[ids[bounds[j]:bounds[j + 1]]] = True
            spans = lengths[i]
            ends = np.cumsum(spans)
            common = np.add.reduceat(shares[ids[np.repeat(bounds[i] - ends + spans, spans) + np.arange(ends[-1])]],
                                     ends - spans, dtype=np.int64)
            shares[ids[bounds[j]:bounds[j + 1]]] = False
            i = i[(100 + percent) * common >= percent * (size[i] + size[j])]
            groups, first = np.unique(group[i], return_index=True)
            links += [(names[k], names[j]) for k in i[first]]
            group[np.isin(group, groups)] = group[j]
        return pa.table([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])
    return joined


def _clusters(sets: DataFrame, percent: int) -> DataFrame:
    """(node, component) of the sets that meet on a prefix shingle with sizes that fit, directly or over others."""
    taken = f"size - ceil({percent} * size / 100) + 1"
    band = F.floor(F.log("size") / (math.log(100 / percent) * (1 + 1e-9)))
    prefixes = (sets.select("node", "size", band.alias("band"), F.expr("size - size(shingles)").alias("alone"),
                            F.posexplode(F.expr(f"slice(shingles, 1, cast({taken} - size + size(shingles) as int))")).alias("at", "shingle"))
                .withColumn("place", F.expr("alone + at + 1")))
    indexed = prefixes.where(f"{100 + percent} * (size - place + 1) >= {2 * percent} * size")
    heads = indexed.groupBy("shingle", "band").agg(F.min("node").alias("head"))
    near = prefixes.select("node", "shingle", F.explode(F.array("band", F.col("band") - 1)).alias("band"))
    return connected_components(near.join(heads, ["shingle", "band"]).where("node != head").select("node", "head").distinct())


def _blocks(sets: DataFrame) -> DataFrame:
    """The sets with the group that they are compared in; a large cluster is cut into blocks, and each pair of them is a group."""
    clusters = sets.groupBy("component").agg(F.sum(F.size("shingles")).alias("shingles"))
    clusters = clusters.select("component", F.ceil(F.col("shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"), "shingles")
    small = clusters.where("blocks = 1").agg(F.sum("shingles")).first()[0] or 0
    cut = sets.join(clusters.drop("shingles"), "component").withColumn("own", F.expr("cast(pmod(xxhash64(node), blocks) as int)"))
    together = F.pmod(F.xxhash64("component"), F.lit(small // BLOCK_SHINGLES + 1))
    pair = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    return (cut.select("node", "known", "size", "shingles", "own", "blocks", "component", pair)
            .select("node", "known", "size", "shingles", F.when(F.col("own") == F.col("other"), -1).otherwise(F.col("own")).alias("block"),
                    F.when(F.col("blocks") == 1, together).otherwise(F.col("component")).alias("cluster"),
                    F.when(F.col("blocks") == 1, -1).otherwise(F.least("own", "other")).alias("low"),
                    F.greatest("own", "other").alias("high")))


def described_sets(texts: DataFrame) -> DataFrame:
    """Per row (id, text): doc_id, n_shingles and node, the name of its set of shingles, which is NULL if it has none."""
    return texts.mapInArrow(_describe, "doc_id long, n_shingles long, node long")


def links_between_sets(texts: DataFrame, n_shingles: int, percent: int, known: DataFrame | None = None) -> DataFrame:
    """Links (a, b) between sets that share ``percent`` % of their union, enough to connect all sets that such links connect.

    ``texts`` has one column; ``n_shingles`` is about the number of their shingles and
    sets how many ranges they are dealt to. ``known`` (node, component) names sets that are
    connected already; only links between different components are looked for then.
    """
    ranges = n_shingles // HELD_SHINGLES + 1
    kinds = "range int, nodes array<long>, sizes array<int>, counts array<int>, shingles binary"
    sets = stored(texts.mapInArrow(_deal(ranges), kinds).groupBy("range").applyInArrow(_shared(ranges), f"{kinds}, sets binary")
                  .groupBy("range").applyInArrow(_able(percent), "node long, size int, shingles array<long>"), "able-sets")
    clustered = sets.join(_clusters(sets, percent), "node")
    if known is None:
        clustered = clustered.withColumn("known", F.col("node"))
    else:
        clustered = (clustered.join(known.toDF("node", "known"), "node", "left")
                     .withColumn("known", F.coalesce("known", "node")))
    clustered = stored(clustered, "clustered-sets")
    return stored(_blocks(clustered).groupBy("cluster", "low", "high").applyInArrow(_joined(percent), "a long, b long"), "links")


def similar_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = PERCENT) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles and component_id, the smallest id reachable over links.

    Texts are linked when the intersection of their sets of five-word shingles (ASCII case
    ignored) is at least ``percent`` % of the union; a text of fewer than five words is one
    shingle. NULL texts and texts without words are linked with nothing and have their own
    id. Repeated rows and ids are judged by their own texts and keep their rows; a NULL id is
    never the smallest, and a component of NULL ids only has a NULL ``component_id``. Other
    columns are ignored. Shingles and sets are told apart by 64-bit hashes.
    """
    texts = docs.select(F.col(f"`{id_column}`").cast("long").alias("doc_id"), F.col(f"`{text_column}`").alias("text"))
    described = stored(described_sets(texts), "described-texts")
    links = links_between_sets(texts.select("text"), described.agg(F.sum("n_shingles")).first()[0] or 0, percent)
    labelled = (described.join(connected_components(links), "node", "left")
                .withColumn("component", F.coalesce("component", "node")).select("doc_id", "n_shingles", "component"))
    smallest = labelled.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return labelled.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of linked texts over the ``documents`` table."""
    return similar_texts(Tables(spark, folder).read("documents"))
