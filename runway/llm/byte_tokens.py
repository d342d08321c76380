"""Byte-level BPE token ids of whole texts, as the public 50k vocabulary defines them."""

from __future__ import annotations

import base64
import os
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken

from runway.llm.pieces import Memo, cut_pieces, distinct_pieces, join_texts, spread

VOCABULARY = "byte_bpe_50k.tiktoken"
END_OF_TEXT = {"<|endoftext|>": 50256}
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteTokens:
    """Encodes runs of texts; the special token's text stands for its id."""

    def __init__(self, folder: str):
        with open(os.path.join(folder, VOCABULARY), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.lengths = np.zeros(max(ranks.values()) + 2, dtype=np.int64)
        for token, rank in ranks.items():
            self.lengths[rank] = len(token)
        for text, rank in END_OF_TEXT.items():
            self.lengths[rank] = len(text)
        self.memo = Memo(self.merge)

    def merge(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece. Words with their space are merged as one text, which falls apart into them again."""
        found = [b""] * len(pieces)
        words = []
        for i, piece in enumerate(pieces):
            if piece[0] == " " and piece[1:].isalpha():
                words.append(i)
            elif piece in END_OF_TEXT:
                found[i] = np.array([END_OF_TEXT[piece]], dtype="<u4").tobytes()
            else:
                found[i] = np.array(self.encoding.encode_ordinary(piece), dtype="<u4").tobytes()
        if words:
            ids = self.encoding.encode_to_numpy("".join([pieces[i] for i in words])).astype("<u4")
            ends = np.cumsum([len(pieces[i].encode()) for i in words])
            cuts = 4 * (np.searchsorted(np.cumsum(self.lengths[ids]), ends) + 1)
            data, last = ids.tobytes(), 0
            for i, cut in zip(words, cuts.tolist()):
                found[i] = data[last:cut]
                last = cut
        return found

    def encode(self, texts: pa.Array, marks: str = "") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids, the ``len(texts) + 1`` offsets of each text's ids, and whether a token ends a piece with a mark."""
        run = join_texts(texts.to_pylist(), END_OF_TEXT)
        pieces = cut_pieces(run, keep_spaces=True)
        distinct = distinct_pieces(run, pieces)
        ids, counts = spread(self.memo.ids(distinct.texts, distinct.hashes), distinct.places, "<u4")
        ends = np.concatenate([[0], np.cumsum(counts)])
        marked = np.zeros(len(ids), dtype=bool)
        if marks and len(ids):
            has_mark = np.fromiter((any(m in t for m in marks) for t in distinct.texts), bool, len(distinct.texts))
            marked[ends[1:][has_mark[distinct.places]] - 1] = True
        return ids, ends[np.searchsorted(pieces.starts, run.bounds)], marked


@cache
def byte_tokens(folder: str) -> ByteTokens:
    """One encoder for each Python process."""
    return ByteTokens(folder)


def tokenizer_folder(folder: str | None) -> str:
    """The folder of the vocabulary files; the environment variable TOKENIZER_DIR unless given."""
    return folder or os.environ["TOKENIZER_DIR"]
