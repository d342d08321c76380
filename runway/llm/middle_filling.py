"""Fill-in-the-middle training texts: a span is moved to the end, between marks that say where it belongs.

A text is cut at units, each a word with the white space before it. One match of
the repeated unit over the whole text keeps every repetition, so the ends of its
captures give both the number of units and the places of the two cuts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.llm.words import blocks
from runway.sources.tables import Tables

UNITS = regex.compile(r"([\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+)*+")
PREFIX, SUFFIX, MIDDLE = MARKS = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
SEED, CHANGED_PERCENT, SUFFIX_FIRST_PERCENT = 42, 50, 80


def _draws(seed: int, doc_id: int | None) -> list[int]:
    """Four numbers below 2**32 that depend on the seed and the id alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4]) for i in range(0, 16, 4)]


def fill_in_middle(doc_id: int | None, text: str, seed: int = SEED, changed: int = CHANGED_PERCENT,
                   suffix_first: int = SUFFIX_FIRST_PERCENT) -> tuple[int, str, int | None, int | None, str]:
    """(units, form, code points before the first cut, between the cuts, output) of one text."""
    ends = UNITS.fullmatch(text).ends(1)
    one, other, change, order = _draws(seed, doc_id)
    if not text or change % 100 >= changed or any(mark in text for mark in MARKS):
        return len(ends), PLAIN, None, None, text
    first, second = sorted((one % (len(ends) + 1), other % (len(ends) + 1)))
    start, end = (ends[k - 1] if k else 0 for k in (first, second))
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if order % 100 < suffix_first:
        form, output = SUFFIX_FIRST, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    else:
        form, output = PREFIX_FIRST, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
    return len(ends), form, start, end - start, output


def _transform(seed: int, changed: int, suffix_first: int):
    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                part = batch.slice(block.first, len(block))
                rows = [fill_in_middle(i, text or "", seed, changed, suffix_first)
                        for i, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist())]
                n, form, prefix, middle, output = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()),
                     pa.array(middle, pa.int64()), pa.array(output, pa.string())],
                    ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])
    return transform


def middle_last(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", seed: int = SEED,
                changed: int = CHANGED_PERCENT, suffix_first: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """Per row of ``docs``: doc_id, n units, form, prefix_chars, middle_chars and the training text ``output``.

    ``changed`` % of the texts are cut, and of these ``suffix_first`` % begin with the
    suffix. What happens to a text depends on the seed and its id only, so runs can
    be repeated and equal ids are drawn alike. NULL texts count as empty; empty texts
    and those that contain one of the marks stay plain, with NULL lengths. A NULL id
    has its own draw. Repeated rows keep their rows and other columns are ignored.
    Whole texts are cut in one pass over the rows, without a shuffle.
    """
    return (docs.select(F.col(f"`{id_column}`").cast("long").alias("doc_id"), F.col(f"`{text_column}`").alias("text"))
            .mapInArrow(_transform(seed, changed, suffix_first), "doc_id long, n long, form string, prefix_chars long, "
                        "middle_chars long, output string"))


def restored(output: Column, form: Column) -> Column:
    """The text from which an output of this form was made."""
    middle = F.substring_index(output, MIDDLE, -1)
    rest = F.substring_index(output, MIDDLE, 1)
    before = F.when(form == SUFFIX_FIRST, F.substring_index(rest, PREFIX, -1)).otherwise(
        F.substring_index(F.substring_index(rest, SUFFIX, 1), PREFIX, -1))
    after = F.when(form == PREFIX_FIRST, F.substring_index(rest, SUFFIX, -1)).otherwise(
        F.substring_index(F.substring_index(rest, PREFIX, 1), SUFFIX, -1))
    return F.when(form == PLAIN, output).otherwise(F.concat(before, middle, after))


def middle_last_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``documents`` table: forms, cuts, and digests of the outputs and of the texts rebuilt from them."""
    made = middle_last(Tables(spark, folder).read("documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")).cast("binary"), 256).alias("restored_sha256"))
