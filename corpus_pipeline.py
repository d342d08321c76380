"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and gets all rows that the stage before it
kept. The stages before the last return the columns of ``documents``; each result is
written as Parquet and read again before the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.llm.languages import UNKNOWN, fit_languages, held_out, identify_languages
from runway.llm.near_duplicates import without_near_duplicates
from runway.llm.packing import pack_documents
from runway.llm.quality_rules import passes, rule_ledger
from runway.session import scratch_path
from runway.sources.tables import Tables


def _rows(docs: DataFrame) -> DataFrame:
    """Each row as one value beside its text, so that its columns can have any names."""
    return docs.select(F.struct(*(f"`{c}`" for c in docs.columns)).alias("row"), F.col("text"))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break a rule of the current policy. All columns of the others stay as they are."""
    return rule_ledger(_rows(docs), {"row": F.col("row")}).where(passes()).select("row.*")


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no language, which are those without a letter. All columns of the others stay as they are.

    A text with a letter stays whatever language it is taken for, also if nothing was
    learned or a label has the same name as the unknown language.
    """
    judged = identify_languages(_rows(docs), fit_languages(docs.where(~held_out())), {"row": F.col("row")})
    return judged.where((F.col("lang_pred") != UNKNOWN) | F.col("row.text").rlike(r"\p{L}")).select("row.*")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id."""
    return without_near_duplicates(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return pack_documents(docs)


STAGES = [("quality_rules", quality_rules), ("language_id", language_id), ("near_dedup", near_dedup), ("packing", packing)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = Tables(spark, sf_dir).read("documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
