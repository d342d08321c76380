"""Document operators against plain Python versions, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from runway.llm.languages import PhraseCounter, fit_languages, identify_languages
from runway.llm.near_duplicates import _binary, _neighbours, near_duplicates
from runway.llm.packing import pack_documents
from runway.llm.quality_rules import ablation, passes, rule_ledger
from runway.llm.section_tokens import section_tokens
from runway.llm.site_quality import score_quality
from runway.llm.toxicity import score_toxicity, train
from runway.llm.word_tokens import encode_documents, frequent_words

SCHEMA = "doc_id long, text string, lang string, source string, judged int"
ODD = [None, "", " ", "\n\n\t", "one", "two words", "one", "İstanbul ΑΣ Σ", "it's we'll 'S <|endoftext|> a  b\n ", "日本 ١٢ 👍", "a" * 3000]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Random prose, near copies of it with words exchanged, exact copies and odd texts, made up for the test."""
    r = random.Random(5)
    vocabulary = ["".join(r.choices("abcdeé", k=r.randint(1, 7))) for _ in range(300)]
    made = []
    for _ in range(40):
        base = [r.choice(vocabulary) + r.choice(["", "", "", ".", "\n"]) for _ in range(r.randint(6, 150))]
        made.append(" ".join(base))
        for _ in range(r.choice([0, 0, 3, 12])):
            made.append(" ".join(w if r.random() > 0.03 else r.choice(vocabulary) for w in base))
        made.append(made[-1].upper().replace("É", "é"))
    return made + ODD


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with repeated ids, a NULL id and a column whose name the operators use themselves."""
    rows = [(i, t, None, None, 1) for i, t in enumerate(texts)] + [(3, texts[3], None, None, 1), (None, "a null id here", None, None, 1)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.mark.parametrize("search", [True, False])
def test_near_duplicates_equal_all_pairs(docs, texts, search, monkeypatch):
    """Also when the neighbours in the orders show no pair at all."""
    if not search:
        monkeypatch.setattr("runway.llm.near_duplicates._neighbours", lambda reach, agreement: lambda batches: iter(()))
    sets = []
    for text in texts:
        own = words((text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets.append({tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    found = near_duplicates(docs).where("doc_id IS NOT NULL").distinct().collect()
    assert sorted(map(tuple, found)) == [(i, len(s), g, i == g) for i, (s, g) in enumerate(zip(sets, group))]


def test_every_neighbour_that_agrees_enough_is_confirmed():
    sketch = np.tile(np.arange(20, dtype=np.uint8), (4, 1))
    sketch[2, :3], sketch[3, :15] = 99, 77
    places = pa.RecordBatch.from_arrays([_binary(np.zeros((4, 9), ">u2")), pa.array(range(4), pa.int64()), _binary(sketch)],
                                        ["place", "node", "sketch"])
    found = [(r["a"], r["b"]) for b in _neighbours(3, 0.7)(iter([places])) for r in b.to_pylist()]
    assert sorted(found) == [(0, 1), (0, 2), (1, 2)]


def test_rule_measurements_equal_a_plain_count(docs, texts):
    found = {r.doc_id: r for r in rule_ledger(docs).collect()}
    for i, text in enumerate(texts):
        own, lines = words(text), [x for x in (text or "").split("\n") if words(x)]
        windows = [tuple(own[k:k + 5]) for k in range(len(own) - 4)]
        often = Counter(windows)
        covered = {k + d for k, w in enumerate(windows) if often[w] > 1 for d in range(5)}
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(own), sum(map(len, own)), len(lines) - len(set(lines)), len(covered))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))


def test_ablation_counts_what_each_rule_rejects_alone(docs):
    ledger = rule_ledger(docs)
    rejected = ledger.where(~passes("base")).count()
    rows = {r.rule: r for r in ablation(ledger, "base").collect()}
    both = rows["few_words"].failing - rows["few_words"].only_this
    assert sum(r.only_this for r in rows.values()) + both == rejected


def test_packing_keeps_every_token_once_and_pads_little(docs, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = pack_documents(docs.where("doc_id > 3").repartition(1)).toPandas()
    for doc_id, pieces in rows.groupby("doc_id"):
        ids = np.array(tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids + [1], dtype="<u4")
        at = 0
        for piece in pieces.sort_values("start").itertuples():
            assert piece.start == at and piece.doc_tokens == len(ids)
            assert piece.ids_crc32 == zlib.crc32(ids[at:at + piece.length].tobytes())
            at += piece.length
        assert at == len(ids)
    sizes = rows.groupby("sequence_id").length.sum()
    padding = sum(2048 - s for s in sizes if s & (s - 1))
    assert sizes.max() <= 2048 and padding < 0.03 * sizes.sum()
    ordered = rows.sort_values(["sequence_id", "offset"])
    assert (ordered.groupby("sequence_id").length.cumsum() - ordered.length == ordered.offset).all()


def test_word_tokens_equal_the_tokenizer(docs, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for row in encode_documents(docs).where("doc_id IS NOT NULL").collect():
        ids = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.n_tokens == len(ids)
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_section_tokens_add_up_to_the_whole_document(docs, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for row in section_tokens(docs, F.split("text", "(?<=\n)")).where("doc_id IS NOT NULL").collect():
        assert row.n_tokens == sum(row.section_tokens) == len(tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids)


def test_a_token_across_fields_goes_to_the_larger_part(spark):
    row = spark.createDataFrame([(1, "a th", "e end")], "doc_id long, title string, body string")
    assert section_tokens(row, {"title": F.col("title"), "body": F.col("body")}).first().section_tokens == [2, 1]


def test_languages_are_told_apart_on_unseen_text(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    unseen = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_languages(docs.where(~unseen))
    found = identify_languages(docs.where(unseen), model, {"lang": F.col("lang")})
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.93
    odd = identify_languages(spark.createDataFrame([(None,), ("",), ("12 !?",)], "text string"), model, {"text": F.col("text")})
    assert {(r.lang_pred, r.score) for r in odd.collect()} == {("und", 0.0)}
    assert identify_languages(docs, fit_languages(docs.limit(0)), {}).select("lang_pred").distinct().collect() == [("und",)]


def test_every_language_is_found_with_few_texts_and_copies_among_them(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    unseen = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    few = [("La suno brilas super la maro kaj la birdoj kantas en la arboj de la granda urbo.", "eo"),
           ("Mia amiko loĝas en malgranda domo apud la rivero kaj li ŝatas legi librojn vespere.", "eo"),
           ("La infanoj ludas en la ĝardeno dum la patrino kuiras la manĝon por la tuta familio.", "eo")]
    known = docs.where(~unseen).select("text", "lang").union(spark.createDataFrame(few * 50, "text string, lang string"))
    new = spark.createDataFrame([("La knabo kuris tra la arbaro kaj trovis belan floron apud la granda ŝtono.", "eo")], "text string, lang string")
    judged = identify_languages(docs.where(unseen).select("text", "lang").union(new), fit_languages(known), {"lang": F.col("lang")})
    assert judged.where("lang IS NOT NULL AND lang != lang_pred").count() == 0


def test_phrases_are_the_longest_known_ones():
    """Against a search for each phrase in the learned text."""
    r = random.Random(2)
    known, text = ("".join(r.choices("abc ", k=200)) for _ in range(2))
    text = " ".join((text + "xyz abcabc").split())
    phrases, start = 1, 0
    for end in range(1, len(text) + 1):
        if text[start:end] not in known:
            phrases, start = phrases + 1, end - (text[end - 1] in known)
    counter = PhraseCounter.of(known.encode())
    column = np.frombuffer(text.encode(), np.uint8)[:, None]
    assert counter.count(column, np.ones_like(column, dtype=bool)).tolist() == [phrases]


def test_new_characters_are_cut_like_the_tokenizer_cuts_them(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = [f"a{chr(c)}b{chr(c)}1" for c in (0x0558, 0x1C89, 0x1C8A, 0x088F, 0xA7CB, 0x10D40, 0x13460, 0x323B0, 0xE0FFF)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in encode_documents(docs).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids


def test_the_lexicon_holds_the_most_frequent_words(spark, monkeypatch):
    """Also words that no task meets often."""
    monkeypatch.setattr("runway.llm.word_tokens.LEXICON_WORDS", 2)
    docs = spark.createDataFrame([("often rare%d" % i,) for i in range(8)] + [("local local local",)], "text string").repartition(9)
    assert frequent_words(docs, os.environ["TOKENIZER_DIR"]) == ["often", "rare"]


def test_a_repeated_labelled_id_sends_one_text(spark, monkeypatch):
    sent = []
    monkeypatch.setattr("runway.llm.toxicity.fit_sentences", lambda texts, labels, weights: sent.extend(texts))
    docs = spark.range(20000).selectExpr("id % 2 AS doc_id", "concat('text ', id) AS text")
    train(docs, spark.createDataFrame([(0, 0), (1, 1), (1, 1)], "doc_id long, toxic int"))
    assert len(sent) == 2


def test_toxic_sentences_are_found_from_document_labels(spark):
    """The insult is an invented word."""
    r = random.Random(3)
    rows = []
    for i in range(300):
        sentences = [" ".join(r.choices(["sun", "rain", "tree", "road", "blue"], k=6)) for _ in range(5)]
        if i % 4 == 0:
            sentences[2] = "you are a zorgle today"
        rows.append((i, ". ".join(sentences), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train(docs.where("doc_id < 200").drop("toxic"), docs.select("doc_id", "toxic").where("doc_id < 200"))
    for row in score_toxicity(docs.where("doc_id >= 200"), model, {"text": F.col("text"), "toxic": F.col("toxic")}).collect():
        assert (row.score >= 0.5) == (row.toxic == 1)
        assert [row.text[s.start:s.end].strip() for s in row.toxic_sentences] == ["you are a zorgle today"] * row.toxic
    odd = spark.createDataFrame([(None,), ("",)], "text string")
    assert [r.score for r in score_toxicity(odd, model, {}).collect()] == [0.0, 0.0]


def test_sparse_sites_lean_on_the_whole(spark):
    text = "some plain words that make up a text of more than ten words"
    rows = [(i, text, "good.example" if i < 60 else "poor.example", int(i < 60 or i % 10 == 0)) for i in range(120)]
    rows += [(200, text, "new.example", None), (201, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, host string, quality int")
    found = {r.doc_id: r for r in score_quality(docs, docs.select("doc_id", "quality"), F.col("host"), F.lit("/")).collect()}
    assert len(found) == 122
    assert found[0].site_share > 0.9 > found[200].site_share > 0.3 > found[100].site_share
    assert found[0].kept and not found[101].kept


def test_empty_tables_give_no_rows(docs):
    none = docs.limit(0)
    labels = none.select("doc_id", F.lit(1).alias("quality"))
    for result in (near_duplicates(none), rule_ledger(none), pack_documents(none), encode_documents(none),
                   score_quality(none, labels, F.col("source"), F.col("lang")), section_tokens(none, F.split("text", "\n"))):
        assert result.count() == 0


def test_digest_of_no_tokens_is_that_of_nothing(spark):
    row = encode_documents(spark.createDataFrame([(1, None)], "doc_id long, text string")).select(F.sha2("ids", 256)).first()
    assert row[0] == hashlib.sha256(b"").hexdigest()
