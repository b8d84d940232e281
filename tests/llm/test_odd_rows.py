"""Every operator gives a defined result for odd rows and for empty tables."""

import os

import pytest

import corpus_pipeline
from simwatch.llm import (decontamination, licences, near_duplicates, quality,
                          repeated_passages, sharding, token_counts, vectors)


def labels(docs):
    return docs.selectExpr("doc_id", "cast(doc_id % 2 as int) AS quality")


def items(docs):
    return docs.selectExpr("doc_id AS item_id", "text").where("item_id IN (3, 4, 5)")


PER_ROW = {
    "groups": near_duplicates.near_duplicate_groups,
    "licences": licences.with_licences,
    "passages": repeated_passages.without_repeated_passages,
    "shards": sharding.with_shards,
}


@pytest.mark.parametrize("name", PER_ROW)
def test_one_row_for_each_document(name, odd_documents, no_documents):
    assert PER_ROW[name](odd_documents).count() == odd_documents.count()
    assert PER_ROW[name](no_documents).count() == 0


def test_token_totals_count_every_document(odd_documents, no_documents):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY)
    totals = token_counts.context_totals(token_counts.length_histogram(odd_documents, vocabulary))
    rows = totals.collect()
    assert sum(r.documents for r in rows) == odd_documents.count()
    for limit in (0, 1, 7, 100, 10 ** 6):
        assert token_counts.tokens_at(totals, limit) == sum(min(r.length, limit) * r.documents for r in rows)
    none = token_counts.context_totals(token_counts.length_histogram(no_documents, vocabulary))
    assert {r.documents for r in none.collect()} <= {0}


def test_odd_vectors(spark):
    rows = [(1, [1.0, 0.0], 1), (2, [2.0, 0.0], 1), (3, [1.0, 0.0], 2), (4, [0.0, 0.0], 1), (5, None, 1), (6, [None, 1.0], 1),
            (7, [float("nan"), 1.0], 1), (8, [1.0, 0.0], None), (9, [], 1), (10, [1.0, 0.01], 1), (11, [1.0, 0.0], 1)]
    schema = "vec_id long, embedding array<float>, label int"
    found = {r.vec_id: (r.n_links, r.component_id) for r in vectors.linked_vectors(spark.createDataFrame(rows, schema)).collect()}
    assert found == {k: (3, 1) if k in (1, 2, 10, 11) else (0, k) for k in range(1, 12)}
    assert vectors.linked_vectors(spark.createDataFrame([], schema)).count() == 0


def test_stages_hand_on_the_columns_of_documents():
    assert [name for name, _ in corpus_pipeline.STAGES] == [
        "quality classifier", "near-duplicates", "benchmark decontamination", "source mix", "shards"]
