"""Connected components, URL decisions and vector search on rows made up for the tests."""

from __future__ import annotations

import numpy as np

import corpus_pipeline
from runway.llm.graph import connected_components
from runway.llm.nearest_vectors import nearest_vectors
from runway.llm.url_filters import equivalent_urls, judge_urls


def test_components_of_a_path_a_star_and_a_loop(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (300, 300), (12, 11)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 160), 100)}


def test_decisions_follow_redirects_and_canonical_links(spark):
    pages = [
        (1, "https://a.example.org/x?utm_source=q", '<link href="https://bad.net/p" rel=canonical>'),
        (2, "http://A.example.org/x#top", None),
        (3, None, None),
        (4, "no scheme", ""),
        (5, "http://q.org/", '<META http-equiv="refresh" content="0; url=//s.example.net/en/1"><link rel="canonical" href="http://bad.net/">'),
        (6, "http://example.com/de/1?x", ""),
        (6, "http://notexample.com/de/1", ""),
    ]
    pages = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = judge_urls(pages, equivalent_urls(pages)).collect()
    assert sorted((r.page_id, r.host, r.path, r.rule or "", r.verdict) for r in found) == [
        (1, "a.example.org", "/x", "", "block"), (2, "a.example.org", "/x", "", "block"), (3, "", "", "", "allow"),
        (4, "", "", "", "allow"), (5, "q.org", "/", "", "allow"), (6, "example.com", "/de/1", "example.com/de/", "block"),
        (6, "notexample.com", "/de/1", "", "allow")]


def test_relative_targets_start_from_the_page(spark):
    cases = [("https://a.org/x/y?q=1", "page.html", "a.org/x/page.html"), ("https://a.org/x/y/", "../../../z/./w", "a.org/z/w"),
             ("https://a.org/x/y?q=1#f", "?id=3&amp;p=../4", "a.org/x/y?id=3&p=../4"), ("https://a.org", "b/..", "a.org/"),
             ("https://a.org/x/y", "/go?to=http://b.org/", "a.org/go?to=http://b.org/"), ("https://a.org/x", "mailto:me", None)]
    for tag in ('<link rel="canonical" href="%s">', '<meta http-equiv="refresh" content="0; url=%s">'):
        pages = spark.createDataFrame([(i, url, tag % target) for i, (url, target, _) in enumerate(cases)],
                                      "page_id long, url string, html string")
        edges = {(r.url, r.other) for r in equivalent_urls(pages).collect()}
        assert {(url, other) for url, _, other in cases if other} <= edges
        assert not any("mailto" in other for _, other in edges)


def test_addresses_inside_an_address_have_no_say(spark):
    urls = ["http://a.org/go?to=http://b.net/x", "http://archive.com/web/http://x.net/", "http://b.net/x", "http://a.org/fr/http://x.net/"]
    pages = spark.createDataFrame([(i, url, None) for i, url in enumerate(urls)], "page_id long, url string, html string")
    found = {r.page_id: (r.rule, r.verdict) for r in judge_urls(pages, equivalent_urls(pages)).collect()}
    assert found == {0: (None, "allow"), 1: (None, "allow"), 2: ("net/", "block"), 3: ("org/fr/", "allow")}
    none = pages.limit(0)
    assert judge_urls(none, equivalent_urls(none)).count() == 0


def test_vectors_of_one_id_are_searched_apart(spark):
    random = np.random.default_rng(4)
    vectors = random.normal(size=(200, 8))
    ids = [0, 0, 0, 0, 7, 7, *range(100, 294)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in zip(ids, vectors)], "vec_id long, embedding array<double>")
    found = nearest_vectors(table, "vec_id = 0").orderBy("rank").collect()
    best: dict[int, float] = {}
    for i, score in zip(ids[4:], (vectors[:4] @ vectors[4:].T).max(axis=0)):
        best[i] = max(score, best.get(i, -np.inf))
    expected = sorted(best.items(), key=lambda p: (-p[1], p[0]))[:20]
    assert [r.vec_id for r in found] == [i for i, _ in expected] and np.allclose([r.score for r in found], [s for _, s in expected])
    assert nearest_vectors(table.limit(0), "vec_id = 0").count() == 0


def test_nearest_vectors_reach_the_recall_and_skip_unusable_rows(spark):
    random = np.random.default_rng(1)
    vectors = random.normal(size=(1500, 16)).astype(np.float32)
    vectors[:400] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [None] * 16), (2080, []), (40, rows[40][1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found: dict[int, list] = {}
    for r in nearest_vectors(table, "vec_id % 20 = 0").orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(found) == set(range(0, 1500, 20))
    hits = 0
    for query, answers in found.items():
        scores = vectors.astype(float) @ vectors[query].astype(float)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(1500), -np.round(scores, 9)))[:20]
        assert len(answers) == 20 and np.allclose([s for _, s in answers], scores[[i for i, _ in answers]])
        hits += len({i for i, _ in answers} & set(best.tolist()))
    assert hits >= 0.9 * 20 * len(found)


def test_texts_with_a_letter_have_a_language(spark):
    texts = ["the road and the rain", "der Weg und der Regen", "the road und der Regen", None, "", "12 !?"]
    for labels in (["en", "de", "en"], ["en", "en", "de"], [None] * 3):
        rows = [(i, t, label) for i, (t, label) in enumerate(zip(texts * 4, (labels + [None] * 3) * 4))]
        rows += [(i + 100, "the road and the rain", label and "xx") for i, _, label in rows[:3]]
        docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
        kept = corpus_pipeline.language_id(spark, docs, "").collect()
        assert sorted(map(tuple, kept), key=lambda r: r[0]) == [r for r in rows if r[1] and r[1][0].isalpha()]


def test_stages_keep_columns_of_any_name_and_a_language_named_like_the_unknown_one(spark):
    french = "le chat dort sous la table pendant que il pleut dehors et la nuit tombe"
    german = "der Hund liegt unter dem Tisch weil es draussen regnet und die Nacht kommt"
    rows = [(i, f"{i} {text}", lang, "own", -1, 2, "x", "y", None) for i, (text, lang) in enumerate([(french, "und"), (german, "de")] * 12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, judged string, failures long, n_words long, "
                                       "measured_text string, row string, `odd name` string")
    for stage in (corpus_pipeline.quality_rules, corpus_pipeline.language_id):
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns and sorted(tuple(r)[:8] for r in kept.collect()) == [r[:8] for r in rows]


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    a, b, c, d = (" ".join(f"{name}{i}" for i in range(40)) for name in "abcd")
    rows = [(1, a), (2, a + " more"), (2, b), (2, c), (2, c), (3, b + " more"), (None, d), (None, d), (None, d + " more"),
            (None, a), (None, None), (4, "")]
    kept = corpus_pipeline.near_dedup(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    kept = [tuple(r) for r in kept]
    assert len(kept) == 6 and {(1, a), (2, b), (2, c), (None, None), (4, "")} < set(kept)
    assert sum(i is None and (t or "").startswith("d0") for i, t in kept) == 1


def test_pipeline_stages_keep_columns_and_pack_what_remains(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder).checkpoint()
        assert kept.columns == docs.columns and 0.5 * before < kept.count() <= before
        docs, before = kept, kept.count()
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
