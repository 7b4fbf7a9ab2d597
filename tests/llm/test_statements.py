"""Test the exact (non-approximate) queries against their reference SQL in DuckDB."""

import duckdb
import pytest

from epitally.llm import queries, statements
from epitally.sources.tables import create_local_df
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, make_documents_df, random_text
from tests.support import get_data_dir, write_parquet


@pytest.fixture(scope="module", params=["sample", "odd"])
def folder(request, spark, tmp_path_factory):
    if request.param == "sample":
        return get_data_dir("sf0.01")
    data_dir = tmp_path_factory.mktemp("odd")
    texts = [text for _, text in EDGE_CASE_ROWS] + [
        random_text(1, n) for n in (12, 30, 13, 40)
    ]
    texts += [
        "CC-BY-NC cc by nc; Apache License (Version 2) under the MIT license",
        "cc by",
    ]
    benchmark_items = [
        (9, random_text(1, 14)),
        (10, random_text(1, 13)),
        (11, "ONE"),
        (12, None),
        (13, "same row"),
    ]
    write_parquet(
        make_documents_df(spark, list(enumerate(texts))), data_dir / "documents.parquet"
    )
    benchmark_df = create_local_df(spark, benchmark_items, "item_id long, text string")
    write_parquet(benchmark_df, data_dir / "benchmark.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.benchmark_contamination, statements.BENCHMARK_CONTAMINATION_SQL),
        (queries.repeated_passages, statements.REPEATED_PASSAGES_SQL),
        (queries.license_mentions, statements.BASE_LICENSE_PHRASES_SQL),
    ],
    ids=["contamination", "passages", "licenses"],
)
def test_query_matches_reference_sql(spark, folder, query, sql):
    with duckdb.connect() as conn:
        for table_name in ("documents", "benchmark"):
            conn.read_parquet(f"{folder}/{table_name}.parquet").select(
                "#1, text"
            ).create_view(table_name)
        expected = conn.sql(sql)
        assert to_multiset(
            query(spark, folder).select(expected.columns)
        ) == to_multiset(expected.fetchall())
