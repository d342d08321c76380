"""Sets of five-word shingles of texts, as sorted 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from runway.llm.words import LOWER, Block, find_words, mix, span_hashes, windows


def shingle_sets(block: Block) -> Iterator[np.ndarray]:
    """For each text of a block, the sorted hashes of its distinct shingles (ASCII case ignored)."""
    data = LOWER[block.data]
    words = find_words(block)
    hashes = span_hashes(data, words.starts, words.ends)
    shingles, first = windows(hashes, words.text)
    bounds = np.searchsorted(words.text[first], np.arange(len(block) + 1))
    word_bounds = np.searchsorted(words.text, np.arange(len(block) + 1))
    for i in range(len(block)):
        own = shingles[bounds[i]:bounds[i + 1]]
        if not len(own) and word_bounds[i] < word_bounds[i + 1]:
            few = hashes[word_bounds[i]:word_bounds[i + 1]]
            own, _ = windows(few, np.zeros(len(few), np.int64), len(few))
            own = mix(own + np.uint64(len(few)))
        yield np.unique(own)


def set_number(shingles: np.ndarray) -> np.int64:
    """A 64-bit name of a set: equal sets have equal names."""
    return mix(np.sum(mix(shingles ^ np.uint64(len(shingles))), dtype=np.uint64, keepdims=True)).view(np.int64)[0]
