"""The n-gram join against a comparison of all pairs, on texts made up for the tests and on the documents."""

from __future__ import annotations

import random
import re

import pytest

from runway.llm import ngram_join
from runway.llm.ngram_join import similar_texts


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def all_pairs(rows, percent):
    """Rows (doc_id, n_shingles, component_id), from every pair of texts."""
    sets = [shingles(text) for _, text in rows]
    holders, group = {}, list(range(len(rows)))
    for i, own in enumerate(sets):
        common = {}
        for s in own:
            for j in holders.setdefault(s, []):
                common[j] = common.get(j, 0) + 1
            holders[s].append(i)
        for j, n in common.items():
            if 100 * n >= percent * (len(own) + len(sets[j]) - n) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for (doc_id, _), g in zip(rows, group):
        if doc_id is not None:
            least[g] = min(least.get(g, doc_id), doc_id)
    return [(doc_id, len(s), least.get(g) if s else doc_id) for (doc_id, _), s, g in zip(rows, sets, group)]


def made_up_texts():
    """Families of texts whose similarity lies on both sides of the threshold, and odd rows."""
    draw = random.Random(3)
    texts = [None, "", " \n", "one", "One", "one two", "one two three four five", "one two three four five six"]
    for family in range(12):
        words = [f"w{draw.randrange(4000)}" for _ in range(draw.choice([8, 30, 90, 400]))]
        for _ in range(30):
            changed = [f"x{draw.randrange(10**6)}" if draw.random() < draw.choice([0, 0.01, 0.03, 0.05]) else w for w in words]
            texts.append(" ".join(changed[draw.randrange(4):] + ["more"] * draw.randrange(3)))
    rows = [(i * 3 + 1, t) for i, t in enumerate(texts)]
    return rows + rows[40:60] + [(None, texts[50]), (None, None), (7, texts[90]), (0, texts[-1]), (None, "alone " * 9)]


@pytest.mark.parametrize("percent, held, block", [(80, 4_000_000, 400_000), (75, 5_000, 3_000)])
def test_components_equal_those_of_all_pairs(spark, monkeypatch, percent, held, block):
    monkeypatch.setattr(ngram_join, "HELD_SHINGLES", held)
    monkeypatch.setattr(ngram_join, "BLOCK_SHINGLES", block)
    rows = made_up_texts()
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, node long, component string")
    found = similar_texts(docs, percent=percent).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(all_pairs(rows, percent), key=repr)


def test_documents_are_linked_as_all_pairs_say(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    rows = [tuple(r) for r in docs.collect()]
    assert sorted(map(tuple, similar_texts(docs).collect()), key=repr) == sorted(all_pairs(rows, 80), key=repr)
    assert similar_texts(docs.limit(0)).count() == 0
