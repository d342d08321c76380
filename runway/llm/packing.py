"""Whole documents packed in order into training sequences, with cuts chosen by dynamic programming.

The ids of a run of documents form one line of tokens. Sequences are windows of
that line. A window may end at a document or sentence end at no cost, or inside
a long sentence at a penalty; what it lacks to the sequence length is padding.
The cheapest set of cuts follows from one pass over the possible cuts: the best
previous cut is the minimum over a sliding window, kept in a monotone queue.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.llm.byte_tokens import byte_tokens, tokenizer_folder
from runway.llm.words import blocks
from runway.sources.tables import Tables

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
SENTENCE_MARKS = ".!?\n"
CUT_PENALTY = 24
LONGEST_STEP = 64


def possible_cuts(total: int, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions where a window may end and their penalties: the given ends, and others in long gaps."""
    free = np.unique(np.concatenate([[0], ends, [total]]))
    forced = np.arange(0, total, LONGEST_STEP)
    gap = np.diff(free)[np.searchsorted(free, forced, side="right") - 1]
    cuts = np.union1d(free, forced[gap > LONGEST_STEP])
    return cuts, np.where(np.isin(cuts, free), 0, CUT_PENALTY)


def cheapest_cuts(cuts: np.ndarray, penalties: np.ndarray, length: int = SEQUENCE_TOKENS) -> list[int]:
    """The window ends, first 0, that minimise padding plus penalties; the last window is never padded."""
    place, penalty = cuts.tolist(), penalties.tolist()
    last = len(place) - 1
    best, came = [0] * (last + 1), [0] * (last + 1)
    queue = deque([(0, 0)])
    for j in range(1, last + 1):
        while place[j] - place[queue[0][1]] > length:
            queue.popleft()
        if j == last:
            came[j] = min(range(queue[0][1], last), key=best.__getitem__)
            break
        value, i = queue[0]
        best[j], came[j] = value + length - place[j] + penalty[j], i
        value = best[j] + place[j]
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, j))
    ends = [last] if last else []
    while ends and ends[-1]:
        ends.append(came[ends[-1]])
    return [place[i] for i in reversed(ends)] or [0]


def sequence_bounds(cuts: list[int], length: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Bounds of the sequences: the windows, the last of them split into powers of two, which need no padding."""
    bounds, rest = cuts[:-1], cuts[-1] - cuts[-2] if len(cuts) > 1 else 0
    while rest > 0:
        part = min(length, 1 << (rest.bit_length() - 1))
        bounds.append(bounds[-1] + part)
        rest -= part
    return np.array(bounds)


def _pack(folder: str):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_tokens(folder)
        sequence = TaskContext.get().partitionId() << 40
        for batch in batches:
            for block in blocks(batch.column(1)):
                ids, bounds, marked = encoder.encode(batch.column(1).slice(block.first, len(block)), SENTENCE_MARKS)
                ids = np.insert(ids, bounds[1:], END_OF_DOCUMENT)
                marked = np.insert(marked, bounds[1:], True)
                bounds = bounds + np.arange(len(bounds))
                windows = sequence_bounds(cheapest_cuts(*possible_cuts(len(ids), np.flatnonzero(marked) + 1)))
                starts = np.union1d(bounds[:-1], windows[:-1])
                ends = np.append(starts[1:], len(ids))
                text = np.searchsorted(bounds, starts, side="right") - 1
                window = np.searchsorted(windows, starts, side="right") - 1
                data = memoryview(ids.astype("<u4").tobytes())
                sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)).take(pa.array(text)),
                     *(pa.array(x, pa.int64()) for x in (starts - bounds[text], ends - starts, sums,
                                                        np.diff(bounds)[text], sequence + window,
                                                        starts - windows[window]))],
                    ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])
                sequence += len(windows) - 1
    return pack


def pack_documents(docs: DataFrame, folder: str | None = None, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """One row per piece of a document: where it lies in the document and in which sequence.

    Each document is encoded whole and closed with the token 1; every token lies in
    exactly one piece. Sequences hold up to 2048 tokens and follow the order of
    the rows. Shorter ones are meant to be padded to 2048, except those whose
    length is a power of two. NULL and empty texts are just the closing token;
    repeated rows and ids are packed as often as they come; a NULL id stays NULL.
    ``folder`` holds the vocabulary files (default: the environment variable
    TOKENIZER_DIR). Other columns are ignored. Packing needs no shuffle.
    """
    return (docs.select(F.col(f"`{id_column}`").cast("long").alias("doc_id"), F.col(f"`{text_column}`").alias("text"))
            .mapInArrow(_pack(tokenizer_folder(folder)), "doc_id long, start long, length long, ids_crc32 long, "
                        "doc_tokens long, sequence_id long, offset long"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``documents`` table packed into sequences."""
    return pack_documents(Tables(spark, folder).read("documents"))
