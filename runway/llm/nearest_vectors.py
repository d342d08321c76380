"""Approximate nearest neighbours by inner product, from a search graph for each shard of the vectors.

Vectors are dealt into shards of bounded size by a hash, each shard gets a graph,
and the graphs are stored as an index. Queries come in blocks; every shard answers
every block, and the best answers of all shards are kept. Equal vectors are one
node that knows its smallest ids, as many as an answer can need, so a vector that
many rows share costs no more than any other.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runway.llm.vector_graph import beam_search, build_graph, equally_long
from runway.session import scratch_path
from runway.sources.tables import Tables

SHARD_VECTORS = 10_000
BLOCK_QUERIES = 4_000
SEARCH_BEAM = 160


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector has only finite components, not all of them 0."""
    return vectors.where("vector IS NOT NULL AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < "
                         "double('Infinity')) AND exists(vector, x -> x <> 0)")


def _shards(name: str, rows: int, size: int):
    return F.pmod(F.xxhash64("vector"), F.lit(max(1, -(-rows // size)))).alias(name)


def _build(group: pd.DataFrame) -> pd.DataFrame:
    vectors = np.stack(group["vector"].to_numpy())
    links, entry = build_graph(equally_long(vectors))
    return pd.DataFrame({
        "shard": group["shard"].iloc[:1], "size": group["size"].iloc[:1], "entry": [entry],
        "vectors": [vectors.astype("<f8").tobytes()], "links": [links.astype("<i4").tobytes()],
        "ids": [[i.tolist() for i in group["ids"]]]})


def build_index(vectors: DataFrame, answers: int) -> DataFrame:
    """One row per shard with the graph over its distinct vectors, from rows (vec_id, vector).

    Each distinct vector keeps its ``answers`` + 1 smallest ids, which is all that
    ``answers`` neighbours other than the query itself can take. Vectors of different
    lengths are in different shards.
    """
    rank = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    nodes = (usable(vectors).withColumn("rank", rank).where(F.col("rank") <= answers + 1)
             .groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")))
    path = scratch_path(vectors.sparkSession, "vector-nodes")
    nodes.write.parquet(path)
    nodes = vectors.sparkSession.read.parquet(path)
    return (nodes.select("vector", "ids", F.size("vector").alias("size"), _shards("shard", nodes.count(), SHARD_VECTORS))
            .groupBy("shard", "size").applyInPandas(
                _build, "shard long, size int, entry long, vectors binary, links binary, ids array<array<long>>"))


def _search(answers: int):
    def search(key: tuple, index: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(index) and len(queries):
            own = index.iloc[0]
            vectors = np.frombuffer(own["vectors"], "<f8").reshape(-1, own["size"])
            links = np.frombuffer(own["links"], "<i4").reshape(len(vectors), -1)
            asked = np.stack(queries["vector"].to_numpy()).astype(np.float64)
            flat = np.column_stack([asked, np.zeros(len(asked))]).astype(np.float32)
            places, _ = beam_search(equally_long(vectors), links, own["entry"], flat, SEARCH_BEAM)
            for query, vector, place in zip(queries["query"], asked, places):
                place = place[place >= 0]
                scores = vectors[place] @ vector
                best: dict[int, float] = {}
                for i in np.argsort(-scores, kind="stable").tolist():
                    if len(best) > answers and scores[i] < last:
                        break
                    last = scores[i]
                    for vec_id in own["ids"][place[i]]:
                        best.setdefault(vec_id, last)
                found.extend((query, vec_id, score) for vec_id, score in best.items())
        return pd.DataFrame(found, columns=["query", "vec_id", "score"])
    return search


def search_index(index: DataFrame, queries: DataFrame, answers: int) -> DataFrame:
    """The nearest rows of the index for each query (vec_id, vector), other than the query's own id.

    Returns query_id, rank from 1, vec_id and score, the inner product in double
    precision; ties go to the smaller id. A query is searched by its vector, so the
    vectors of one id have answers of their own, which are merged at the end.
    """
    queries = usable(queries)
    distinct = (queries.groupBy("vector").agg(F.min("vec_id").alias("first"))
                .select("vector", F.xxhash64("first", "vector").alias("query")))
    blocks = distinct.select("query", "vector", F.size("vector").alias("size"),
                             _shards("block", distinct.count(), BLOCK_QUERIES))
    shards = index.select("shard", "size").distinct()
    asked = blocks.join(shards, "size").select("query", "vector", F.col("shard").alias("to_shard"),
                                               F.col("size").alias("to_size"), F.col("block").alias("in_block"))
    offered = index.join(blocks.select("size", "block").distinct(), "size")
    found = (offered.groupBy("shard", "size", "block").cogroup(asked.groupBy("to_shard", "to_size", "in_block"))
             .applyInPandas(_search(answers), "query long, vec_id long, score double"))
    order = [F.desc("score"), F.asc("vec_id")]
    found = found.repartition("query").groupBy("query", "vec_id").agg(F.max("score").alias("score"))
    best = (found.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order)))
            .where(F.col("rank") <= answers + 1).drop("rank"))
    named = queries.join(distinct, "vector").select(F.col("vec_id").alias("query_id"), "query").distinct()
    merged = (named.join(best, "query").where("vec_id != query_id").repartition("query_id")
              .groupBy("query_id", "vec_id").agg(F.max("score").alias("score")))
    return (merged
            .withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order)))
            .where(F.col("rank") <= answers).select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(vectors: DataFrame, is_query: str, answers: int = 20, id_column: str = "vec_id",
                    vector_column: str = "embedding") -> DataFrame:
    """For each row that ``is_query`` selects by vec_id, its nearest ``answers`` rows.

    NULL ids, and vectors that are NULL, empty, all 0 or have NULL or non-finite
    components, take no part. Only vectors of the same length are compared. Repeated
    rows count once. An id with several vectors gets the best answers to any of them and
    stands in an answer once, with its best score. An empty table gives no rows.
    """
    rows = (vectors.select(F.col(f"`{id_column}`").cast("long").alias("vec_id"),
                           F.col(f"`{vector_column}`").cast("array<double>").alias("vector"))
            .where("vec_id IS NOT NULL").distinct())
    path = scratch_path(vectors.sparkSession, "vector-index")
    build_index(rows, answers).write.parquet(path)
    return search_index(vectors.sparkSession.read.parquet(path), rows.where(is_query), answers)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_vectors(Tables(spark, folder).read("embeddings"), "vec_id % 20 = 0")
