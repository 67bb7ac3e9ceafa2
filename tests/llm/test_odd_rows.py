"""Every job runs over odd and over empty tables and keeps one row per input row where it promises that."""

import pytest

import corpus_pipeline
from quayside.llm import (decontamination, near_duplicates, page_text, personal_data, piece_models, quality_model, quality_votes,
                          sharding, token_counts, token_files)

PER_DOCUMENT = [token_files.token_file_index, quality_model.score_quality, personal_data.find_personal_data,
                quality_votes.vote_quality, sharding.shard_assignment, near_duplicates.near_duplicates, piece_models.piece_ids]
OTHERS = [decontamination.benchmark_leaks, token_counts.context_limit_report, page_text.page_texts, corpus_pipeline.run]


@pytest.mark.parametrize("job", PER_DOCUMENT, ids=lambda job: job.__name__)
def test_one_row_per_document(spark, tables, job):
    ids = [row["doc_id"] for row in job(spark, f"{tables}/odd").collect()]
    assert sorted(ids, key=str) == sorted([1, 2, 3, 4, 5, 5, None, 6, 7], key=str)


@pytest.mark.parametrize("job", PER_DOCUMENT + OTHERS, ids=lambda job: job.__name__)
def test_empty_tables_give_no_rows(spark, tables, job):
    assert job(spark, f"{tables}/empty").count() == 0


def test_leaks_in_odd_rows(spark, tables):
    found = decontamination.benchmark_leaks(spark, f"{tables}/odd").select("doc_id", "item_id", "similarity").collect()
    assert sorted(map(tuple, found), key=str) == [(5, 1, 1.0), (5, 1, 1.0), (None, 1, 1.0)]


def test_pages_without_content_have_empty_text(spark, tables):
    rows = page_text.page_texts(spark, f"{tables}/odd").select("page_id", "text", "n_chars").collect()
    assert sorted(map(tuple, rows)) == [(1, "", 0), (2, "", 0), (3, "Hi&bye", 6), (3, "Hi&bye", 6)]


def test_stages_keep_the_columns_and_their_values(spark, odd_docs, tables):
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, odd_docs, f"{tables}/odd")
        assert kept.columns == odd_docs.columns, name
        assert {row["leaks"] for row in kept.select("leaks").collect()} <= {"leaks"}
        assert {row["score"] for row in kept.select("score").collect()} <= {0.5}
