"""Encoding and decoding with a lower-case word BPE vocabulary, backed by a lexicon of frequent words.

The frequent words of a corpus are compiled into a minimal acyclic automaton:
words share their beginnings and endings, and numbers on its transitions add up
to a word's place in a table of token ids. The automaton is a few flat arrays that
each Python process maps from a file. All other words are merged pair by pair,
exactly as the vocabulary says, so the lexicon only decides how fast a word is
encoded, never how.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import tempfile
import unicodedata
import uuid
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.normalizers import NFC, Lowercase, Sequence

from runway.llm.byte_tokens import tokenizer_folder
from runway.llm.pieces import Memo, TextRun, cut_pieces, distinct_pieces, join_texts, spread
from runway.llm.words import blocks
from runway.sources.tables import Tables

VOCABULARY = "word_bpe_49k.json"
WORD_END = "</w>"
LEXICON_WORDS = 50_000
LONGEST_LEXICON_WORD = 32
COUNTED_WORDS = 400_000
GROWING_SCRIPTS = re.compile("[\u0860-\u1dff\u2c00-\u2dff\ua000-\U0010ffff]")
NEWEST = Sequence([NFC(), Lowercase()])


def byte_characters() -> list[str]:
    """The visible character that stands for each byte in the vocabulary."""
    visible = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in set(visible)]
    places = dict(zip(visible, visible)) | {b: 256 + i for i, b in enumerate(hidden)}
    return [chr(places[b]) for b in range(256)]


def normalize(text: str) -> str:
    """Composed and lower-case, character by character, so a final sigma is like any other.

    Scripts that still grow are left to the tokenizers library, whose tables may be newer than Python's.
    """
    if not text.isascii() and GROWING_SCRIPTS.search(text):
        return NEWEST.normalize_str(text)
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


class WordVocabulary:
    """The tokens of a word BPE vocabulary and its merges."""

    def __init__(self, folder: str):
        with open(os.path.join(folder, VOCABULARY), encoding="utf-8") as source:
            described = json.load(source)
        self.ids = described["model"]["vocab"]
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in described["model"]["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in described["added_tokens"]}
        self.tokens = {i: token.encode() for token, i in (self.ids | self.special).items()}
        self.characters = byte_characters()

    def merge(self, word: str) -> list[int]:
        """Token ids of one word: the adjacent pair of lowest rank, leftmost first, is joined until none is left."""
        if word in self.special:
            return [self.special[word]]
        parts = [self.characters[b] for b in word.encode()]
        parts[-1] += WORD_END
        parts = self._merge_short(parts) if len(parts) <= 64 else self._merge_long(parts)
        return [self.ids[p] for p in parts]

    def _merge_short(self, parts: list[str]) -> list[str]:
        ranks, never = self.ranks, len(self.ranks)
        while len(parts) > 1:
            found = [ranks.get(pair, never) for pair in zip(parts, parts[1:])]
            best = min(found)
            if best == never:
                break
            i = found.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _merge_long(self, parts: list[str]) -> list[str]:
        """The same with a heap of pairs and links between the parts, for words of any length."""
        following, before = [*range(1, len(parts)), -1], [*range(-1, len(parts) - 1)]
        queue = [(self.ranks[pair], i, *pair) for i, pair in enumerate(zip(parts, parts[1:])) if pair in self.ranks]
        heapq.heapify(queue)
        while queue:
            _, i, left, right = heapq.heappop(queue)
            j = following[i]
            if parts[i] != left or j < 0 or parts[j] != right:
                continue
            parts[i], parts[j], following[i] = left + right, "", following[j]
            if following[i] >= 0:
                before[following[i]] = i
            for a, b in ((before[i], i), (i, following[i])):
                if a >= 0 and b >= 0 and (parts[a], parts[b]) in self.ranks:
                    heapq.heappush(queue, (self.ranks[parts[a], parts[b]], a, parts[a], parts[b]))
        return [p for p in parts if p]


@cache
def word_vocabulary(folder: str) -> WordVocabulary:
    """One vocabulary for each Python process."""
    return WordVocabulary(folder)


class Lexicon:
    """A minimal acyclic automaton over the UTF-8 bytes of words, with the token ids of each word.

    A transition is found by its state and byte in a sorted array; it leads to a state
    and skips as many words as sort before those behind it.
    """

    def __init__(self, keys: np.ndarray, targets: np.ndarray, skips: np.ndarray, final: np.ndarray,
                 ends: np.ndarray, ids: np.ndarray):
        self.keys, self.targets, self.skips, self.final, self.ends, self.ids = keys, targets, skips, final, ends, ids

    @classmethod
    def compile(cls, words: dict[str, list[int]]) -> Lexicon:
        """Build the automaton from sorted words, sharing equal endings as soon as no later word can change them."""
        ordered = sorted((word.encode(), ids) for word, ids in words.items())
        states, shared = [(False, ())], {(False, ()): 0}
        path: list[list] = [[False, []]]

        def close(depth: int) -> None:
            while len(path) > depth:
                final, onward = path.pop()
                state = (final, tuple(onward))
                if state not in shared:
                    shared[state] = len(states)
                    states.append(state)
                path[-1][1][-1] = (path[-1][1][-1][0], shared[state])

        last = b""
        for word, _ in ordered:
            common = len(os.path.commonprefix([last, word]))
            close(common + 1)
            for byte in word[common:]:
                path[-1][1].append((byte, -1))
                path.append([False, []])
            path[-1][0] = True
            last = word
        close(1)
        states.append((path[0][0], tuple(path[0][1])))
        counts: list[int] = []
        keys, targets, skips = [], [], []
        for number, (final, onward) in enumerate(states):
            passed = int(final)
            for byte, target in onward:
                keys.append(number * 256 + byte)
                targets.append(target)
                skips.append(passed)
                passed += counts[target]
            counts.append(passed)
        ends = np.cumsum([0, *(len(ids) for _, ids in ordered)])
        return cls(np.array(keys or [-1], np.int64), np.array(targets or [0], np.int32), np.array(skips or [0], np.int32),
                   np.array([f for f, _ in states]), ends, np.array([i for _, ids in ordered for i in ids], "<u4"))

    def find(self, words: list[bytes]) -> np.ndarray:
        """The place of each word in the table of ids, or -1; all words are walked together, byte by byte."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        state = np.where(lengths <= LONGEST_LEXICON_WORD, len(self.final) - 1, 0)
        place = np.zeros(len(words), dtype=np.int64)
        data = np.frombuffer(b"".join(words), dtype=np.uint8)
        starts = np.cumsum(lengths) - lengths
        for i in range(min(LONGEST_LEXICON_WORD, int(lengths.max(initial=0)))):
            rest = np.flatnonzero((lengths > i) & (state > 0))
            key = state[rest] * 256 + data[starts[rest] + i]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[at] == key
            place[rest] += np.where(known, self.skips[at], 0)
            state[rest] = np.where(known, self.targets[at], 0)
        return np.where(self.final[state], place, -1)

    def arrays(self) -> list[np.ndarray]:
        return [self.keys, self.targets, self.skips, self.final, self.ends, self.ids]

    @classmethod
    def mapped(cls, arrays: list[np.ndarray]) -> Lexicon:
        """The lexicon read from a memory-mapped file, which has no name and goes with the process."""
        mapped = []
        for array in arrays:
            with tempfile.TemporaryFile() as file:
                file.write(array.tobytes() or b"\0")
                file.flush()
                mapped.append(np.memmap(file, dtype=array.dtype, mode="r", shape=array.shape if array.size else (0,))
                              if array.size else array)
        return cls(*mapped)


def _runs(column: pa.Array, special: dict[str, int]) -> Iterator[tuple[int, int, TextRun]]:
    for block in blocks(column):
        texts = column.slice(block.first, len(block)).to_pylist()
        yield block.first, len(block), join_texts(texts, special, normalize)


def _count_words(folder: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        special = word_vocabulary(folder).special
        counts: dict[str, int] = {}

        def counted() -> pa.RecordBatch:
            short = {w: n for w, n in counts.items() if len(w.encode()) <= LONGEST_LEXICON_WORD}
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array(short.keys(), pa.string()), pa.array(short.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for _, _, run in _runs(batch.column(0), special):
                distinct = distinct_pieces(run, cut_pieces(run, keep_spaces=False))
                for word, n in zip(distinct.texts, np.bincount(distinct.places, minlength=len(distinct.texts)).tolist()):
                    counts[word] = counts.get(word, 0) + n
                if len(counts) > COUNTED_WORDS:
                    yield counted()
        yield counted()
    return count


def frequent_words(docs: DataFrame, folder: str, text_column: str = "text") -> list[str]:
    """The 50,000 most frequent words of up to 32 bytes over all texts, ties by the word.

    Each task reports a count for every distinct word, and the counts of all tasks are summed.
    """
    counted = docs.select(F.col(f"`{text_column}`")).mapInArrow(_count_words(folder), "word string, n long")
    top = (counted.groupBy("word").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "word").limit(LEXICON_WORDS))
    return [r.word for r in top.collect()]


class WordTokens:
    """Encodes texts with the lexicon, and merges the words it lacks."""

    def __init__(self, vocabulary: WordVocabulary, lexicon: Lexicon):
        self.vocabulary, self.lexicon = vocabulary, lexicon
        self.memo = Memo(lambda words: [np.array(vocabulary.merge(w), dtype="<u4").tobytes() for w in words])

    def words(self, run: TextRun) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """Ids of each distinct word, which word stands at each place, and the places where texts begin."""
        pieces = cut_pieces(run, keep_spaces=False)
        distinct = distinct_pieces(run, pieces)
        place = self.lexicon.find([t.encode() for t in distinct.texts])
        ids: list[bytes] = [b""] * len(place)
        known = np.flatnonzero(place >= 0)
        data = self.lexicon.ids.tobytes() if len(known) else b""
        for i, a, b in zip(known.tolist(), (4 * self.lexicon.ends[place[known]]).tolist(),
                           (4 * self.lexicon.ends[place[known] + 1]).tolist()):
            ids[i] = data[a:b]
        new = np.flatnonzero(place < 0)
        for i, merged in zip(new.tolist(), self.memo.ids([distinct.texts[i] for i in new.tolist()], distinct.hashes[new])):
            ids[i] = merged
        return ids, distinct.places, np.searchsorted(pieces.starts, run.bounds)


def decode(ids: np.ndarray, tokens: dict[int, bytes]) -> bytes:
    """The text of a sequence of ids: its tokens, word ends included, with spaces between."""
    return b" ".join([tokens[i] for i in ids.tolist()])


_encoders: dict[str, WordTokens] = {}


def _encode(folder: str, lexicon, name: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = word_vocabulary(folder)
        if name not in _encoders:
            _encoders.clear()
            _encoders[name] = WordTokens(vocabulary, Lexicon.mapped(lexicon.value))
        encoder = _encoders[name]
        for batch in batches:
            for first, size, run in _runs(batch.column(1), vocabulary.special):
                words, places, bounds = encoder.words(run)
                ids, counts = spread(words, places, "<u4")
                ends = np.concatenate([[0], np.cumsum(counts)])[bounds]
                data = ids.tobytes()
                texts = [decode(np.frombuffer(w, "<u4"), vocabulary.tokens) for w in words]
                place = places.tolist()
                decoded = [b" ".join([texts[i] for i in place[a:b]]) for a, b in zip(bounds.tolist(), bounds[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, size),
                     pa.array(np.diff(ends), pa.int64()),
                     pa.array([data[a:b] for a, b in zip((4 * ends).tolist(), (4 * ends[1:]).tolist())], pa.binary()),
                     pa.array(decoded, pa.binary()).cast(pa.string())], ["doc_id", "n_tokens", "ids", "decoded"])
    return encode


def encode_documents(docs: DataFrame, folder: str | None = None, text_column: str = "text") -> DataFrame:
    """Per document: doc_id, n_tokens, ids and the text they decode to.

    The ids are little-endian unsigned 32-bit integers in one binary value.
    NULL and empty texts have no ids and decode to an empty text; repeated rows and
    NULL ids keep their rows. The texts of special tokens stand for their ids.
    ``folder`` holds the vocabulary files (default: the environment variable
    TOKENIZER_DIR). The lexicon comes from all texts of ``docs``.
    """
    folder = tokenizer_folder(folder)
    vocabulary = word_vocabulary(folder)
    lexicon = Lexicon.compile({w: vocabulary.merge(w) for w in frequent_words(docs, folder, text_column)})
    shared = docs.sparkSession.sparkContext.broadcast(lexicon.arrays())
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(f"`{text_column}`").alias("text"))
            .mapInArrow(_encode(folder, shared, uuid.uuid4().hex),
                        "doc_id long, n_tokens long, ids binary, decoded string"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, and digests of its ids and of the text they decode to."""
    encoded = encode_documents(Tables(spark, folder).read("documents"))
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
