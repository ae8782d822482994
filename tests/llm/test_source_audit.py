"""Source divergence against its DuckDB statement, with small and large cells."""

import pytest

from sqlcheck import assert_matches_sql
from streamkit.llm.source_audit import SOURCE_DIVERGENCE_SQL, document_sources, source_divergence


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_divergence_matches_reference_sql(spark, folder, request):
    tables = request.getfixturevalue(folder)
    assert_matches_sql(document_sources(spark, tables), tables, SOURCE_DIVERGENCE_SQL)


def test_result_does_not_depend_on_the_cut(spark, documents):
    whole = source_divergence(documents, least_docs=5).collect()
    cut = source_divergence(documents, least_docs=5, sources=6, terms=50).collect()
    assert sorted(map(tuple, whole)) == sorted(map(tuple, cut))


def test_odd_rows(spark):
    rows = [(None, None, None, 1), ("", "", "", 2), ("Word word", "en", "a", 3), ("word", "en", "b", 4), ("12 !", "en", "c", 5), ("rare", "fr", "a", 6), (None, "fr", "b", 7)]
    docs = spark.createDataFrame(rows, "text string, lang string, source string, term long")
    found = {(r["lang"], r["source"], r["part"], r["item"], r["value"], r["rank"]) for r in source_divergence(docs, least_docs=2).collect()}
    # one common term only, so every source gives it the share 1 or less its part of one
    pairs = {(lang, source, item) for lang, source, part, item, _, _ in found if part == "pair"}
    assert pairs == {("en", x, y) for x in "abc" for y in "abc" if x != y} | {("fr", "a", "b"), ("fr", "b", "a")}
    assert ("fr", "a", "pair", "b", 0, 1) in found
    assert source_divergence(docs.limit(0)).count() == 0
