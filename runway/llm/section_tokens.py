"""Token counts of the sections of a document, from one encoding of the whole document.

Encoding each section alone would change tokens at its edges, and encoding twice
costs twice. Here the document is encoded once; each token covers a span of
bytes, and the spans are matched with those of the sections. A token that
crosses a boundary belongs to the section that holds most of its bytes, and to
the earlier one if two hold as many. So the counts of the sections always add
up to the count of the document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.llm.byte_tokens import byte_tokens, tokenizer_folder
from runway.llm.words import blocks
from runway.sources.tables import Tables


def allocate(token_ends: np.ndarray, section_ends: np.ndarray) -> np.ndarray:
    """Tokens of each section; both arrays hold where their spans end, and both cover the same bytes from 0."""
    starts = np.concatenate([[0], token_ends[:-1]])
    first = np.searchsorted(section_ends, starts, side="right")
    last = np.searchsorted(section_ends, token_ends, side="left")
    owner = first.copy()
    for i in np.flatnonzero(last > first).tolist():
        edges = np.concatenate([[starts[i]], section_ends[first[i]:last[i]], [token_ends[i]]])
        owner[i] = first[i] + int(np.argmax(np.diff(edges)))
    return np.bincount(owner, minlength=len(section_ends))


def _count(folder: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_tokens(folder)
        for batch in batches:
            for block in blocks(batch.column(1)):
                ids, _, _ = encoder.encode(batch.column(1).slice(block.first, len(block)))
                parts = batch.column(2).slice(block.first, len(block))
                sizes = parts.flatten().to_numpy().astype(np.int64)
                bounds = np.concatenate([[0], np.cumsum(pa.compute.list_value_length(parts).to_numpy())]).astype(np.int32)
                filled = sizes > 0
                counts = np.zeros(len(sizes), dtype=np.int64)
                if filled.any():
                    counts[filled] = allocate(np.cumsum(encoder.lengths[ids]), np.cumsum(sizes[filled]))
                total = np.diff(np.concatenate([[0], np.cumsum(counts)])[bounds])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)), pa.array(total, pa.int64()),
                     pa.ListArray.from_arrays(pa.array(bounds), pa.array(counts))], ["doc_id", "n_tokens", "section_tokens"])
    return count


def section_tokens(docs: DataFrame, sections: dict[str, Column] | Column, folder: str | None = None) -> DataFrame:
    """Per document: doc_id, n_tokens and section_tokens, the tokens of each section in order.

    The document is its sections, one after another: either one array column of
    texts, or named text columns. NULL sections are empty and have 0 tokens; a NULL
    array is a document without sections. Repeated rows and NULL ids are counted
    like others. ``folder`` holds the vocabulary files (default: the environment
    variable TOKENIZER_DIR).
    """
    parts = F.array(*sections.values()) if isinstance(sections, dict) else sections
    parts = F.transform(F.coalesce(parts, F.array().cast("array<string>")), lambda x: F.coalesce(x, F.lit("")))
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), parts.alias("parts"))
            .select("doc_id", F.array_join("parts", "").alias("text"), F.transform("parts", F.octet_length).alias("sizes"))
            .mapInArrow(_count(tokenizer_folder(folder)), "doc_id long, n_tokens long, section_tokens array<long>"))


def paragraph_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document and of each of its paragraphs, which end with their line break."""
    return section_tokens(Tables(spark, folder).read("documents"), F.split("text", "(?<=\n)"))
