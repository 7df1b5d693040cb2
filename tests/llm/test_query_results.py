"""The licence and search queries over the test tables, which hold nulls and repeated rows."""

import pytest

from sparkwell.llm import queries


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_licences_of_documents(spark, sf_dir, odd_dir, which):
    tables = sf_dir if which == "sf" else odd_dir
    rows = queries.document_licences(spark, tables).collect()
    assert len(rows) == queries.table(spark, tables, "documents").count()
    for r in rows:
        assert (r.n_base == 0) == (r.first_word is None) == (r.last_word is None) == (r.base_labels == "")
        base, labels = ({*text.split(",")} - {""} for text in (r.base_labels, r.labels))
        assert base <= labels and 0 <= r.score <= 1 and (r.score > 0) == bool(labels)
        assert r.n_base < 2 or r.first_word < r.last_word < r.n_words
    assert any(r.n_base for r in rows) and not all(r.n_base for r in rows)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_of_benchmark_items(spark, sf_dir, odd_dir, which):
    found = {}
    for r in queries.benchmark_matches(spark, sf_dir if which == "sf" else odd_dir).collect():
        found.setdefault(r.item_id, []).append((r["rank"], -r.score, r.doc_id))
    for ranked in found.values():
        ranked.sort()
        assert [r[0] for r in ranked] == list(range(1, len(ranked) + 1)) and len(ranked) <= 50
        assert [r[1:] for r in ranked] == sorted(r[1:] for r in ranked)
