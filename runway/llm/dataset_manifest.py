"""Merkle manifest of a dataset: one digest per row, one per group, one for everything, and a proof for each row.

The digests of a group stand in the order of their ids. Runs of 16 neighbours are
hashed to one parent, and so on until one digest is left; the digests of all
groups, in the order of the groups, are hashed to the root in the same way. At
each level, columns with fixed offsets backwards and forwards hold a node's
neighbours; the node's slot in its run and the length of the run say which of
them are siblings. The first node of a run hashes its parent. A row's path is the
siblings on the way to the root, from which the root can be computed again.

Nodes are numbered inside a group from a table sorted over all groups, and windows
hold 256 nodes each, so no task gets a whole group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runway.llm.stored import stored
from runway.sources.tables import Tables

RUN = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def hashed(*digests: Column) -> Column:
    """The binary digest of several digests, which are written one after another as hexadecimal text."""
    return F.unhex(F.sha2(F.lower(F.hex(F.concat(*digests))), 256))


def row_digest(*values: Column) -> Column:
    """The binary digest of a row: each value with its length in bytes before it, or a dash if it is NULL."""
    texts = [v.cast("string") for v in values]
    return F.unhex(F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256))


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """The nodes with their ``position`` in their ``key``, from 0, and the ``size`` of the key.

    Rows are sorted over all keys and numbered inside each partition; a small table of
    the partitions' counts gives the rest. The column ``tie`` splits equal rows.
    """
    columns = ["key", *order, "tie"]
    placed = stored(nodes.withColumn("tie", F.monotonically_increasing_id()), "unsorted-nodes")
    placed = stored(placed.repartitionByRange(*columns).sortWithinPartitions(*columns).drop("tie")
                    .withColumn("at", F.monotonically_increasing_id()), "sorted-nodes")
    part = F.shiftright("at", 33).alias("part")
    of_key = Window.partitionBy("key")
    earlier = of_key.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shares = (placed.groupBy("key", part).agg(F.min("at").alias("first"), F.count("*").alias("share"))
              .select("key", "part", "first", F.coalesce(F.sum("share").over(earlier), F.lit(0)).alias("earlier"),
                      F.sum("share").over(of_key).alias("size")))
    return (placed.withColumn("part", part).join(shares, ["key", "part"])
            .withColumn("position", F.col("at") - F.col("first") + F.col("earlier"))
            .drop("at", "part", "first", "earlier"))


def _with_siblings(level: DataFrame) -> DataFrame:
    """The nodes with ``stretch`` and the digests of the siblings ``before`` and ``after`` them."""
    slot = F.col("position") % RUN
    length = F.least(F.lit(RUN), F.col("size") - F.col("position") + slot)
    near = Window.partitionBy("key", "stretch").orderBy("position")
    nothing = F.lit(b"")
    before = [F.when(slot >= k, F.lag("digest", k).over(near)).otherwise(nothing) for k in range(RUN - 1, 0, -1)]
    after = [F.when(slot + k < length, F.lead("digest", k).over(near)).otherwise(nothing) for k in range(1, RUN)]
    return (level.withColumn("stretch", F.expr(f"position div {RUN * RUN}"))
            .withColumns({"before": F.concat(*before), "after": F.concat(*after)}))


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """The levels of the trees over numbered nodes, the given ones first; a key with one node left has no parent."""
    levels = [nodes]
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        runs = _with_siblings(levels[-1].select("key", "position", "size", "digest").where("size > 1"))
        levels.append(stored(runs.where(F.col("position") % RUN == 0).select(
            "key", F.expr(f"position div {RUN}").alias("position"), F.expr(f"(size + {RUN - 1}) div {RUN}").alias("size"),
            hashed(F.col("digest"), F.col("after")).alias("digest")), "parents"))
        largest = -(-largest // RUN)
    return levels


def _roots(levels: list[DataFrame]) -> DataFrame:
    """(key, digest) of the last node of each tree."""
    return reduce(DataFrame.union, (level.where("size = 1").select("key", "digest") for level in levels))


def _with_paths(levels: list[DataFrame], ends: DataFrame) -> DataFrame:
    """The lowest level with ``path`` and ``subroot``; ``ends`` holds both for the root of each key.

    The paths of 16 parents lie in one row, so that the children keep the partitioning of their windows.
    """
    upper = None
    for level in reversed(levels):
        own = level.where("size = 1").select("key", "position").join(ends, "key").select("key", "position", "path", "subroot")
        upper = own if upper is None else upper.select(own.columns).union(own)
        shelves = upper.groupBy("key", F.expr(f"position div {RUN}").alias("stretch")).agg(
            F.array_sort(F.collect_list(F.struct("position", "path", "subroot"))).alias("shelf"))
        parent = F.col("shelf")[F.expr(f"position div {RUN} % {RUN}").cast("int")]
        siblings = F.array(F.struct("before", "after"))
        upper = (_with_siblings(level).join(shelves, ["key", "stretch"])
                 .withColumns({"path": F.when(F.col("size") == 1, parent["path"]).otherwise(F.concat(siblings, parent["path"])),
                               "subroot": parent["subroot"]})
                 .drop("stretch", "shelf", "before", "after"))
    return upper


def merkle_manifest(leaves: DataFrame) -> DataFrame:
    """Per row of ``leaves`` (group, doc_id, digest and any others): the subroot of its group, the root and its path.

    ``path`` lists, from the row to the root, the digests of the siblings ``before`` and
    ``after`` the node, one after another. Groups stand in bytewise order, a NULL group
    first; rows of a group in the order of their ids, NULL first, and those of equal ids
    by digest, so equal tables have equal roots. A group with one row is its own
    subroot. All digests are binary. An empty table gives no rows.
    """
    keyed = leaves.withColumn("key", F.coalesce(F.concat(F.lit("="), F.col("group").cast("string")), F.lit("")))
    rows = _levels(stored(_numbered(keyed, ["doc_id", "digest"]), "leaves"))
    groups = _levels(stored(_numbered(_roots(rows).select(F.lit("").alias("key"), F.col("key").alias("group"), "digest"),
                                      ["group"]), "subroots"))
    root = _roots(groups).first()
    top = groups[0].sparkSession.createDataFrame([("", [], b"")], "key string, path array<struct<before:binary,after:binary>>, subroot binary")
    ends = stored(_with_paths(groups, top).select(F.col("group").alias("key"), "path", F.col("digest").alias("subroot")),
                  "group-paths")
    return (_with_paths(rows, ends).withColumn("root", F.lit(root["digest"] if root else None).cast("binary"))
            .drop("key", "position", "size"))


def folded(digest: Column, path: Column) -> Column:
    """The root that follows from a row's digest and its path."""
    return F.aggregate(path, digest, lambda node, level: hashed(level["before"], node, level["after"]))


def proof_digest(path: Column) -> Column:
    """The binary digest of all siblings on a path, from the row to the root."""
    return hashed(F.aggregate(path, F.lit(b""), lambda all, level: F.concat(all, level["before"], level["after"])))


def verified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of the ``documents`` table by source, and a check of it against a copy with some texts changed.

    In the copy, the text of every fifth document by the checksum of its id is in lower case (A to Z only).
    """
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    docs = Tables(spark, folder).read("documents")
    values = {name: F.col(name) for name in FIELDS}
    changed = values | {"text": F.translate("text", capitals, capitals.lower())}
    leaves = docs.select(F.col("source").alias("group"), "doc_id", row_digest(*values.values()).alias("digest"),
                         F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, row_digest(*changed.values())).alias("changed"))
    found = merkle_manifest(leaves).withColumn("folded", folded(F.coalesce("changed", "digest"), F.col("path")))

    def text(digest: Column) -> Column:
        return F.lower(F.hex(digest))

    return found.select("doc_id", text(F.col("digest")).alias("leaf"), text(F.col("subroot")).alias("subroot"),
                        text(F.col("root")).alias("root"), text(proof_digest(F.col("path"))).alias("proof_sha256"),
                        text(F.col("folded")).alias("folded_root"), (F.col("folded") == F.col("root")).alias("verified"))
