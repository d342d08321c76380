"""The language of a text by cross-parsing: how few phrases of a known language it takes to write it.

A suffix automaton of some labelled text knows every substring of it. A text is
cut greedily into the longest phrases that the automaton accepts; the better the
language fits, the longer its phrases. The number of phrases per character,
relative to what texts of other languages need, is the language's cost,
and the cheapest language wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from runway.llm.words import LOWER, Block, blocks
from runway.sources.tables import Tables

UNKNOWN = "und"
SAMPLE_TEXTS = 160
LANGUAGE_BYTES = 48_000
ALL_BYTES = 480_000
STRETCH = 256

_LETTER = np.zeros(256, dtype=bool)
_LETTER[ord("a"):ord("z") + 1] = True
_LETTER[0x80:] = True


def plain(block: Block) -> Block:
    """Lower-case letters only, words separated by one space."""
    data = LOWER[block.data]
    letter = _LETTER[data]
    before = np.concatenate([[False], letter[:-1]])
    before[block.offsets[:-1][block.offsets[:-1] < len(data)]] = False
    keep = letter | before
    return Block(block.first, np.where(letter, data, 32).astype(np.uint8)[keep],
                 np.concatenate([[0], np.cumsum(keep)])[block.offsets])


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """The transitions of the smallest automaton that accepts every substring of ``text``; state 0 is the start."""
    moves, link, length, last = [{}], [-1], [0], 0
    for byte in text:
        new, at = len(moves), last
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        while at >= 0 and byte not in moves[at]:
            moves[at][byte] = new
            at = link[at]
        if at >= 0:
            target = moves[at][byte]
            if length[target] == length[at] + 1:
                link[new] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = link[new] = copy
                while at >= 0 and moves[at].get(byte) == target:
                    moves[at][byte] = copy
                    at = link[at]
        last = new
    return moves


@dataclass
class PhraseCounter:
    """Counts the phrases of many texts at once.

    ``moves`` holds, for each state and class of bytes, twice the next state, plus
    one where the phrase could not go on and a new one begins. The last class fills up
    short stretches and changes nothing.
    """

    classes: np.ndarray
    width: int
    moves: np.ndarray

    @classmethod
    def of(cls, text: bytes) -> PhraseCounter:
        automaton = suffix_automaton(text)
        seen = sorted(automaton[0])
        classes = np.full(256, len(seen), dtype=np.int32)
        classes[seen] = np.arange(len(seen))
        width = len(seen) + 2
        moves = np.ones((len(automaton), width), dtype=np.int32)
        moves[:, [classes[b] for b in seen]] = [2 * automaton[0][b] + 1 for b in seen]
        moves[:, -1] = 2 * np.arange(len(automaton))
        for state, onward in enumerate(automaton):
            for byte, target in onward.items():
                moves[state, classes[byte]] = 2 * target
        return cls(classes, width, moves.ravel())

    def count(self, stretches: np.ndarray, inside: np.ndarray) -> np.ndarray:
        """Phrases in each column of ``stretches``; only bytes marked ``inside`` count."""
        steps = np.where(inside, self.classes[stretches], self.width - 1).astype(np.int32)
        state = np.zeros(stretches.shape[1], dtype=np.int32)
        phrases = np.ones(stretches.shape[1], dtype=np.int32)
        for step in steps:
            move = self.moves[state * self.width + step]
            phrases += move & 1
            state = move >> 1
        return phrases


@dataclass
class LanguageModel:
    """A phrase counter for each language, and the phrases per character it needs for other languages."""

    names: list[str]
    counters: list[PhraseCounter]
    usual: np.ndarray

    def costs(self, block: Block) -> np.ndarray:
        """Per text and language, phrases per character against the usual; infinite for texts without letters."""
        text = plain(block)
        lengths = np.diff(text.offsets)
        parts = -(-lengths // STRETCH)
        owner = np.repeat(np.arange(len(text)), parts)
        number = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
        at = (text.offsets[owner] + number * STRETCH) + np.arange(STRETCH)[:, None]
        inside = at < text.offsets[owner + 1]
        stretches = text.data[np.where(inside, at, 0)] if len(text.data) else at.astype(np.uint8)
        phrases = [np.bincount(owner, counter.count(stretches, inside), minlength=len(text)) for counter in self.counters]
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(lengths > 0, np.array(phrases) / lengths, np.inf).T.reshape(len(text), -1) / self.usual


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from rows (text, lang) with a language.

    For each language, up to 160 different whole texts, chosen by hash and short ones first,
    are collected until they hold 48,000 bytes, or an equal share of 480,000 where there are
    more than ten languages. At least one text is taken. These bounds keep the automata small
    whatever the input.

    How many phrases an automaton usually needs is measured on the texts of the other
    languages. So neither copies of a learned text nor a small number of texts change it.
    """
    usable = (labelled.where("lang IS NOT NULL AND text RLIKE '\\\\p{L}'")
              .select("lang", "text", F.xxhash64("text").alias("place"), F.octet_length("text").alias("size")))
    names = usable.select("lang", "place", "size").distinct()
    limit = min(LANGUAGE_BYTES, ALL_BYTES // max(names.select("lang").distinct().count(), 1))
    own = Window.partitionBy("lang").orderBy(F.greatest("size", F.lit(limit // 8)), "place")
    chosen = (names.withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= SAMPLE_TEXTS)
              .withColumn("before", F.sum("size").over(own.rowsBetween(Window.unboundedPreceding, -1)))
              .where(F.coalesce("before", F.lit(0)) < limit).select("lang", "place", "rank"))
    sample = usable.join(F.broadcast(chosen), ["lang", "place"]).groupBy("lang", "rank").agg(F.min("text").alias("text"))
    texts: dict[str, list[str]] = {}
    for row in sample.orderBy("lang", "rank").collect():
        texts.setdefault(row.lang, []).append(row.text)
    learned = [next(blocks(pa.array(["\n".join(own)]))) for own in texts.values()]
    model = LanguageModel(list(texts), [PhraseCounter.of(plain(own).data.tobytes()) for own in learned], np.ones(len(texts)))
    if len(texts) > 1:
        costs = np.concatenate([model.costs(own) for own in learned])
        np.fill_diagonal(costs, 0)
        model.usual = costs.sum(axis=0) / (len(texts) - 1)
    return model


def _predict(model):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.value.names, UNKNOWN], dtype=object)
        for batch in batches:
            for block in blocks(batch.column(batch.num_columns - 1)):
                part = batch.slice(block.first, len(block))
                known = part.column(batch.num_columns - 2).to_numpy(zero_copy_only=False)
                best, score = np.full(len(block), len(names) - 1), np.zeros(len(block))
                if len(names) > 1:
                    costs = model.value.costs(block)
                    known = known & np.isfinite(costs[:, 0])
                    best = np.where(known, costs.argmin(axis=1), best)
                    cheap = np.sort(np.column_stack([costs, np.full(len(block), np.inf)]), axis=1)
                    score[known] = 1 - cheap[known, 0] / cheap[known, 1]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-2], pa.array(names[best], pa.string()), pa.array(score)],
                    [*batch.schema.names[:-2], "lang_pred", "score"])
    return predict


def identify_languages(docs: DataFrame, model: LanguageModel, columns: dict[str, Column], text_column: str = "text") -> DataFrame:
    """The given columns of each document with ``lang_pred`` and ``score``, how much cheaper it is than the next.

    NULL texts and texts without a letter get ``und`` and the score 0, as all
    texts do when nothing was learned. Every row is judged by its own text alone.
    """
    text = F.col(f"`{text_column}`")
    chosen = docs.select(*(c.alias(name) for name, c in columns.items()),
                         F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("has_letter"), text.alias("judged_text"))
    return chosen.mapInArrow(_predict(docs.sparkSession.sparkContext.broadcast(model)), StructType(
        [*chosen.schema[:-2], StructField("lang_pred", StringType()), StructField("score", DoubleType())]))


def held_out() -> Column:
    """The quarter of the documents that language models are not trained on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from the documents that are not held out."""
    docs = Tables(spark, folder).read("documents")
    model = fit_languages(docs.where(~held_out()))
    return identify_languages(docs, model, {"doc_id": F.col("doc_id").cast("long"), "held_out": held_out()})
