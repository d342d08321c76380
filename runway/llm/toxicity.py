"""Toxic documents and the sentences that make them so, learned from document labels alone.

A document is a bag of sentences and is toxic if any of them is. Each sentence
gets a probability from its words and their beginnings, so that inflected and compound
forms of a known word count too; a noisy-or combines the sentences: the document is clean
only if every sentence is. Training fits the sentence model so that the combined
probabilities match the document labels, and the same model then points at the
offending sentences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runway.llm.words import LOWER, Block, blocks, find_words, mix, span_hashes
from runway.sources.tables import Tables

TRAINING_TEXTS_PER_LABEL = 2500
TRAINING_CHARACTERS_PER_LABEL = 20_000_000
FEATURES = 1 << 18
EPOCHS = 160
STEP = 0.15
SPARSITY = 3e-5
FEWEST_TEXTS = 3
START = -8.0
BEGINNINGS = (4, 5)

_BREAKS = np.ones(256, dtype=bool)
_BREAKS[ord("a"):ord("z") + 1] = False
_BREAKS[ord("A"):ord("Z") + 1] = False
_BREAKS[0x80:] = False
_SENTENCE_END = np.zeros(256, dtype=bool)
_SENTENCE_END[list(b".!?\n")] = True


@dataclass
class Sentences:
    """Byte spans of the sentences of a block, their text, and each word feature with its sentence."""

    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    word_sentence: np.ndarray
    word_feature: np.ndarray


def find_sentences(block: Block) -> Sentences:
    """Sentences end at a full stop, exclamation or question mark or line end; words are runs of letters.

    The features of a word are itself and its first four and five bytes. A word
    repeated in a row counts once.
    """
    spans = find_words(block, _SENTENCE_END)
    words = find_words(block, _BREAKS)
    data = LOWER[block.data]
    hashes = span_hashes(data, words.starts, words.ends)
    sentence = np.searchsorted(spans.starts, words.starts, side="right") - 1
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (sentence[1:] != sentence[:-1])
    owners, features = [sentence[new]], [hashes[new]]
    for length in BEGINNINGS:
        longer = new & (words.ends - words.starts > length)
        owners.append(sentence[longer])
        features.append(mix(span_hashes(data, words.starts[longer], words.starts[longer] + length)))
    return Sentences(spans.starts, spans.ends, spans.text, np.concatenate(owners),
                     (np.concatenate(features) % np.uint64(FEATURES)).astype(np.int64))


@dataclass
class SentenceModel:
    """A weight for each word feature and a bias."""

    weights: np.ndarray
    bias: float

    def logits(self, sentences: Sentences) -> np.ndarray:
        return self.bias + np.bincount(sentences.word_sentence, self.weights[sentences.word_feature],
                                       minlength=len(sentences.starts))


def _softplus(x: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, x)


def document_scores(logits: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """The noisy-or of each text's sentence probabilities; 0 for a text without sentences."""
    return -np.expm1(-np.bincount(text, _softplus(logits), minlength=texts))


def fit_sentences(texts: list[str], labels: np.ndarray, weights: np.ndarray) -> SentenceModel:
    """Fit the sentence model to weighted document labels by gradient descent with adaptive steps.

    Features in fewer than three of the texts carry no weight, so a rare word cannot
    explain a label, and a penalty keeps the weights of uninformative ones at 0. Without labels of both kinds the model finds nothing toxic.
    """
    model = SentenceModel(np.zeros(FEATURES), START)
    if len(set(labels.tolist())) < 2:
        return model
    owner, sentence, feature, count, texts_before = [], [], [], 0, 0
    for block in blocks(pa.array(texts)):
        found = find_sentences(block)
        owner.append(found.text + texts_before)
        sentence.append(found.word_sentence + count)
        feature.append(found.word_feature)
        count += len(found.starts)
        texts_before += len(block)
    owner, sentence, feature = map(np.concatenate, (owner, sentence, feature))
    used_in = np.unique(owner[sentence] * FEATURES + feature) % FEATURES
    common = np.bincount(used_in, minlength=FEATURES) >= FEWEST_TEXTS
    sentence, feature = sentence[common[feature]], feature[common[feature]]
    names, feature = np.unique(feature, return_inverse=True)
    w, bias = np.zeros(len(names)), START
    seen, seen_bias = np.full(len(names), 1e-12), 1e-12
    for _ in range(EPOCHS):
        z = bias + np.bincount(sentence, w[feature], minlength=count)
        total = np.maximum(np.bincount(owner, _softplus(z), minlength=len(texts)), 1e-9)
        pull = weights * np.where(labels == 1, -1 / np.expm1(np.minimum(total, 500)), 1.0)
        slope = pull[owner] / (1 + np.exp(-z))
        down, down_bias = np.bincount(feature, slope[sentence], minlength=len(names)), slope.sum()
        seen, seen_bias = seen + down**2, seen_bias + down_bias**2
        pace = 3 * STEP / np.sqrt(seen)
        w -= pace * down
        w = np.sign(w) * np.maximum(np.abs(w) - pace * SPARSITY, 0)
        bias -= STEP * down_bias / np.sqrt(seen_bias)
    model.weights[names], model.bias = w, bias
    return model


def train(docs: DataFrame, labels: DataFrame) -> SentenceModel:
    """Learn from documents (doc_id, text) and labels (doc_id, toxic).

    At most 2,500 labelled ids of each kind, chosen by a hash of the id, are used, with
    one text each, and no more texts once those before hold 20 million characters; each
    kind is weighted by its share of all labels.
    """
    labels = labels.where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    in_order = Window.orderBy(F.xxhash64("doc_id"), "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    rows = []
    for kind in sorted(counts):
        chosen = labels.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_TEXTS_PER_LABEL)
        texts = (docs.join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"))
                 .withColumn("before", F.sum(F.coalesce(F.length("text"), F.lit(0))).over(in_order)))
        rows.append(texts.where(F.coalesce("before", F.lit(0)) < TRAINING_CHARACTERS_PER_LABEL)
                    .select("text", F.lit(kind).alias("toxic")).toPandas())
    if not rows:
        return SentenceModel(np.zeros(FEATURES), START)
    texts = [t or "" for part in rows for t in part["text"]]
    kinds = np.concatenate([part["toxic"].to_numpy() for part in rows])
    share = np.concatenate([np.full(len(part), counts[kind] / sum(counts.values()) / max(len(part), 1))
                            for kind, part in zip(sorted(counts), rows)])
    return fit_sentences(texts, kinds, share)


def _score(model):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(batch.num_columns - 1)):
                sentences = find_sentences(block)
                logits = model.value.logits(sentences)
                toxic = np.flatnonzero(logits >= 0)
                base = block.offsets[sentences.text[toxic]]
                spans = pa.StructArray.from_arrays(
                    [pa.array(sentences.starts[toxic] - base, pa.int64()), pa.array(sentences.ends[toxic] - base, pa.int64())],
                    ["start", "end"])
                offsets = np.searchsorted(sentences.text[toxic], np.arange(len(block) + 1)).astype(np.int32)
                part = batch.slice(block.first, len(block))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array(document_scores(logits, sentences.text, len(block))),
                     pa.ListArray.from_arrays(pa.array(offsets), spans)],
                    [*batch.schema.names[:-1], "score", "toxic_sentences"])
    return score


def score_toxicity(docs: DataFrame, model: SentenceModel, columns: dict[str, Column], text_column: str = "text") -> DataFrame:
    """The given columns of each document, its ``score`` from 0 to 1 and its ``toxic_sentences``.

    The sentences are byte spans of the UTF-8 text whose own probability is at least
    one half. NULL and empty texts score 0 and have none. Each row is judged by its
    own text alone.
    """
    chosen = docs.select(*(c.alias(name) for name, c in columns.items()), F.col(f"`{text_column}`").alias("judged_text"))
    types = [f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema[:-1]]
    return chosen.mapInArrow(_score(docs.sparkSession.sparkContext.broadcast(model)),
                             ", ".join([*types, "score double", "toxic_sentences array<struct<start:bigint,`end`:bigint>>"]))


def held_out() -> Column:
    """The fifth of the documents whose labels are not learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score, decision and offending sentences of every document."""
    tables = Tables(spark, folder)
    docs = tables.read("documents")
    model = train(docs.where(~held_out()), tables.read("labels").where(~held_out()))
    scored = score_toxicity(docs, model, {"doc_id": F.col("doc_id").cast("long"), "held_out": held_out()})
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "toxic_sentences")
