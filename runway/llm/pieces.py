"""Texts cut into the pieces that byte-pair merges never cross, many texts at once.

Both patterns used here tell apart letters, numbers, white space and other
characters, and split off the English endings 's, 't, 're, 've, 'm, 'll and 'd.
The cuts are found with numpy on the code points of several texts together;
each distinct piece of a block is then encoded once and its ids are copied to
all its places. Pieces are told apart by 64-bit hashes.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pandas as pd
import regex
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from runway.llm.words import span_hashes

OTHER, LETTER, NUMBER, SPACE = range(4)
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
MEMO_PIECES = 400_000


@cache
def character_classes() -> np.ndarray:
    """The class of every code point.

    The tokenizers library has character tables of its own, which decide about the
    characters that are too new for Python's.
    """
    classes = np.zeros(0x110000, dtype=np.uint8)
    everything = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}")):
        for run in regex.finditer(pattern + "+", everything):
            classes[ord(run[0][0]):ord(run[0][-1]) + 1] = kind
        new = "".join(c for c in map(chr, np.flatnonzero(classes == kind)) if unicodedata.category(c) == "Cn")
        classes[_codes(new)] = OTHER
        for run, _ in Split(Regex(f"[^{pattern}]+"), "removed").pre_tokenize_str(new):
            classes[_codes(run)] = kind
    classes[WHITE_SPACE] = SPACE
    return classes


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), dtype="<u4")


@dataclass
class TextRun:
    """Several texts as one string, where each begins and ends, and the spans of special tokens."""

    string: str
    bounds: np.ndarray
    special: list[tuple[int, int]] = field(default_factory=list)


def join_texts(texts: Iterable[str | None], special: Iterable[str] = (),
               normalize: Callable[[str], str] | None = None) -> TextRun:
    """Put texts together; NULL counts as empty. Special tokens are found before normalising."""
    pattern = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
    parts, bounds, spans, at = [], [0], [], 0
    for text in texts:
        text = text or ""
        pieces = pattern.split(text) if pattern and "<|" in text else [text]
        for i, piece in enumerate(pieces):
            if normalize and not i % 2:
                piece = normalize(piece)
            if i % 2:
                spans.append((at, at + len(piece)))
            parts.append(piece)
            at += len(piece)
        bounds.append(at)
    return TextRun("".join(parts), np.array(bounds), spans)


@dataclass
class Pieces:
    """Start and end of each piece in the string, and the code points of the string."""

    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray


def cut_pieces(run: TextRun, keep_spaces: bool) -> Pieces:
    """The pieces of all texts of a run.

    With ``keep_spaces``, a space belongs to the piece after it and other white
    space makes pieces of its own; without, white space is dropped and each
    number character stands alone.
    """
    codes = _codes(run.string)
    size = len(codes)
    if not size:
        return Pieces(np.zeros(0, np.int64), np.zeros(0, np.int64), codes)
    kind = character_classes()[codes]
    edge = np.zeros(size + 1, dtype=bool)
    edge[run.bounds] = True
    for start, end in run.special:
        edge[[start, end]] = True
    start = edge[:-1].copy()
    start[1:] |= kind[1:] != kind[:-1]
    alone = start & np.append(start[1:], True)
    if keep_spaces:
        last = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~edge[1:-1])
        start[last] = True
        start[last + 1] = codes[last] != 32
    else:
        start |= kind == NUMBER
    quote = np.flatnonzero((codes == 39) & start & alone & ~edge[1:])
    if len(quote):
        padded = np.append(codes, [0, 0, 0]).astype(np.uint32)
        one, two = padded[quote + 1], padded[quote + 2]
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = np.zeros(len(quote), dtype=bool)
        for a, b in ("re", "ve", "ll"):
            long |= (one == ord(a)) & (two == ord(b))
        long &= ~edge[np.minimum(quote + 2, size)]
        joined = quote[short | long]
        start[joined + 1] = False
        after = joined + np.where(short, 2, 3)[short | long]
        start[after[after < size]] = True
    for first, end in run.special:
        start[first + 1:end] = False
    starts = np.flatnonzero(start)
    ends = np.append(starts[1:], size)
    if not keep_spaces:
        words = kind[starts] != SPACE
        starts, ends = starts[words], ends[words]
    return Pieces(starts, ends, codes)


@dataclass
class Distinct:
    """The distinct pieces of a run: their texts and hashes, and which of them stands at each place."""

    texts: list[str]
    hashes: np.ndarray
    places: np.ndarray


def distinct_pieces(run: TextRun, pieces: Pieces) -> Distinct:
    places, hashes = pd.factorize(span_hashes(pieces.codes, pieces.starts, pieces.ends))
    first = np.zeros(len(hashes), dtype=np.int64)
    first[places[::-1]] = np.arange(len(places))[::-1]
    spans = zip(pieces.starts[first].tolist(), pieces.ends[first].tolist())
    return Distinct([run.string[a:b] for a, b in spans], hashes, places)


def spread(items: list[bytes], places: np.ndarray, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """The values of ``items[place]`` for each place, one after another, and how many each place has."""
    values = np.frombuffer(b"".join(items), dtype=dtype)
    sizes = np.fromiter(map(len, items), np.int64, len(items)) // values.itemsize
    begins = np.cumsum(sizes) - sizes
    counts = sizes[places]
    ends = np.cumsum(counts)
    shift = begins[places] - (ends - counts)
    return values[np.repeat(shift, counts) + np.arange(ends[-1] if len(ends) else 0)], counts


class Memo:
    """Ids of pieces met before, for one Python process; emptied when full, so its memory is bounded."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]]):
        self.encode = encode
        self.known: dict[int, bytes] = {}

    def ids(self, texts: list[str], hashes: np.ndarray) -> list[bytes]:
        """The ids of each piece as little-endian unsigned 32-bit integers."""
        if len(self.known) > MEMO_PIECES:
            self.known.clear()
        keys = hashes.tolist()
        new = [i for i, key in enumerate(keys) if key not in self.known]
        self.known.update(zip([keys[i] for i in new], self.encode([texts[i] for i in new])))
        return [self.known[key] for key in keys]
