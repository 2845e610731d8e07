"""Every operator on odd rows, repeated rows, clashing column names and empty tables."""

from __future__ import annotations

import os

import pytest
from pulsekit.llm.sim_hash import drop_near_duplicates
from pulsekit.llm.source_mixing import measure, mix_sources, repeat_rows
from pulsekit.llm.url_rules import judge_urls
from pulsekit.llm.vector_links import link_vectors
from pulsekit.llm.vector_search import top_k

SCHEMA = "doc_id long, text string, lang string, source string, score string, size string"
# Texts made up for the tests: null, empty, blank, symbols, repeated and very long ones.
ROWS = [
    (1, None, "en", None, "x", "y"), (2, "", None, "a", None, None), (None, " \t\n", "en", "b", "x", None),
    (3, "the cat sat on the mat", "en", "a", "x", "y"), (3, "the cat sat on the mat", "en", "a", "x", "y"),
    (4, "le chat est sur la table", "fr", "a", "x", "y"), (5, "word " * 30_000, "en", None, None, "y"),
    (6, "x" * 100_000, None, "b", None, "y"), (7, "!!! 123 \U0001f600", "fr", "c", "x", "y"), (None, None, None, None, None, None),
]


@pytest.fixture(scope="module", params=["odd", "empty"])
def docs(spark, request):
    return spark.createDataFrame(ROWS if request.param == "odd" else [], SCHEMA)


def test_row_choosing_operators_keep_the_columns(docs):
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    mixed = repeat_rows(mix_sources(measure(docs.drop("size")), [1.0]))
    assert mixed.columns == docs.drop("size").columns
    if docs.count():
        ids = [r.doc_id for r in kept.select("doc_id").collect()]
        # Null, empty and blank texts are one group, named by document 1; the repeated row stays once.
        assert sorted(ids) == [1, 3, 4, 5, 6, 7]


def test_urls_without_host_and_empty_tables(spark):
    rules = spark.createDataFrame([("com", "/", "block")], "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, None, "x"), (2, "no scheme", "x"), (3, "", None)], "page_id long, url string, path string")
    assert {(r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()} == {("", "", None, "allow")}
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert judge_urls(pages, rules.limit(0)).count() == 3


def test_vectors_that_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, None, 1), (1, [1.0, None], 1), (2, [nan, 1.0], 1), (3, [inf, 1.0], 1), (4, [0.0, 0.0], 1), (5, [1.0, 0.0], None),
            (6, [1.0, 0.0], 1), (7, [1.0, 0.0], 1), (7, [1.0, 0.0], 1), (8, [1.0], 1), (9, [], 1), (None, [1.0, 0.0], 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in link_vectors(vectors).collect()}
    assert found[6] == (1, 6, True) and found[7] == (1, 6, False)
    assert all(found[i] == (0, i, True) for i in (0, 1, 2, 3, 4, 5, 8, 9)) and found[None] == (0, None, False)
    best = top_k(vectors, vectors["vec_id"] == 6, k=5).collect()
    assert [(r.rank, r.vec_id, r.score) for r in sorted(best, key=lambda r: r.rank)] == [(1, 5, 65536), (2, 7, 65536), (3, 4, 0)]
    assert link_vectors(vectors.limit(0)).count() == 0 and top_k(vectors.limit(0), vectors["vec_id"] == 6).count() == 0
