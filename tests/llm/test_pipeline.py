"""Test the pipeline stages individually and end to end. All texts and the email address are synthetic."""

import hashlib

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from epitally.llm import bpe
from epitally.llm.queries import load_multilingual_vocabulary
from epitally.sources.tables import create_local_df
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, random_text
from tests.support import write_parquet

EMAIL_ADDRESS = "jo@example.org"


def make_corpus_df(spark, records):
    return make_documents_df(spark, records).withColumns(
        {"lang": lit("ww"), "n_chars": length("text")}
    )


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = create_local_df(
        spark, [(1, random_text(700, 30))], "item_id bigint, text string"
    )
    write_parquet(benchmark_df, tmp_path / "benchmark.parquet")
    return tmp_path


def test_pipeline_applies_every_stage(spark, folder):
    clean_texts = {i: random_text(i, 200) for i in range(60)}
    contaminated_text = f"{random_text(700, 30)} {random_text(99, 50)}"
    texts_to_drop = {
        100: "12345",
        101: None,
        102: clean_texts[3].upper(),
        103: contaminated_text,
    }
    records = [
        *clean_texts.items(),
        *texts_to_drop.items(),
        (200, f"{random_text(200, 300)} {EMAIL_ADDRESS}"),
    ]
    unknown_language_df = make_corpus_df(spark, [(104, "Ελληνικό κείμενο")]).withColumn(
        "lang", lit(None)
    )
    write_parquet(
        make_corpus_df(spark, records).union(unknown_language_df),
        folder / "documents.parquet",
    )

    result_df = corpus_pipeline.run(spark, str(folder))
    rows = result_df.withColumn(
        "text", bpe.decode("token_ids", load_multilingual_vocabulary())
    ).collect()
    decoded_texts = {row.doc_id: row.text.decode() for row in rows}
    anonymized_text = decoded_texts.pop(200)
    assert decoded_texts == clean_texts
    assert (
        anonymized_text.startswith(random_text(200, 300))
        and "@" in anonymized_text
        and EMAIL_ADDRESS not in anonymized_text
    )
    assert all(
        row.decoded_sha256 == hashlib.sha256(row.text).hexdigest() for row in rows
    )
    assert all(row.n_tokens == len(row.token_ids) for row in rows)


@pytest.mark.parametrize("number, n_dropped", list(enumerate([4, 3, 0, 0, 0])))
def test_each_stage_handles_edge_case_rows(spark, folder, number, n_dropped):
    docs_df = make_corpus_df(spark, EDGE_CASE_ROWS)
    result_df = corpus_pipeline.STAGES[number][1](spark, docs_df, str(folder))
    assert len(result_df.collect()) == len(EDGE_CASE_ROWS) - n_dropped
    assert (
        result_df.dtypes == docs_df.dtypes or number == len(corpus_pipeline.STAGES) - 1
    )


def test_pipeline_handles_empty_input(spark, folder):
    write_parquet(make_corpus_df(spark, []), folder / "documents.parquet")
    assert corpus_pipeline.run(spark, str(folder)).collect() == []
