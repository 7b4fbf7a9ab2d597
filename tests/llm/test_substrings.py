"""Test substring deduplication against a brute-force index of all sliding windows."""

import hashlib
import math

import numpy as np
import pyarrow as pa
import pytest

from epitally.llm import queries, substrings
from epitally.llm.arrays import compress_deltas
from epitally.llm.relays import Hop
from epitally.llm.substrings import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    random_text,
    sample_rows,
    split_on_whitespace,
)
from tests.support import get_data_dir, get_physical_plan, write_parquet


def brute_force_substring_dedup(records, window_size=13):
    """Yield each row's ID, word count, removed word count and remaining words."""
    ranked_docs = [
        (math.inf if i is None else i, split_on_whitespace(text)) for i, text in records
    ]
    min_rank_by_window = {}
    for rank, words in ranked_docs:
        for window in zip(*(words[i:] for i in range(window_size))):
            min_rank_by_window[window] = min(rank, min_rank_by_window.get(window, rank))
    for (doc_id, _), (rank, words) in zip(records, ranked_docs):
        windows = enumerate(zip(*(words[i:] for i in range(window_size))))
        removed_positions = {
            start + i
            for start, window in windows
            if min_rank_by_window[window] < rank
            for i in range(window_size)
        }
        yield doc_id, len(words), len(removed_positions), [
            w for pos, w in enumerate(words) if pos not in removed_positions
        ]


def run_substring_dedup(spark, records, *dedup_args):
    result_rows = remove_repeated_passages(
        make_documents_df(spark, records), *dedup_args
    ).collect()
    return to_multiset(
        (row.doc_id, row.n_words, row.n_removed, split_on_whitespace(row.text))
        for row in result_rows
    )


@pytest.mark.parametrize(
    "size, block_bytes", [(1, 1 << 20), (3, 700), (6, 2000), (13, 1 << 20)]
)
def test_removes_duplicate_windows_within_and_across_blocks(spark, size, block_bytes):
    records = EDGE_CASE_ROWS + [
        (i % 140, random_text(i, i % 70, vocabulary=2 + i % 3)) for i in range(150)
    ]
    records += [
        (None, random_text(60, 60, vocabulary=2)),
        (2**63 - 2, "x " * 40),
        (-(2**63), "x " * 30),
    ]
    assert run_substring_dedup(spark, records, size, block_bytes) == to_multiset(
        brute_force_substring_dedup(records, size)
    )


def test_handles_widely_shared_passage_and_long_text(spark):
    records = [
        (i, f"{random_text(i, 20)} {random_text(0, 60)} {random_text(0, 60)}")
        for i in range(1, 400)
    ]
    records += [
        (500, f"{random_text(500, 200_000)} {random_text(7, 20)}"),
        (501, "echo " * 50_000),
    ]
    assert run_substring_dedup(spark, records, 13, 20_000) == to_multiset(
        brute_force_substring_dedup(records)
    )


@pytest.mark.parametrize("max_fan_out", [3, 5])
def test_multi_hop_shuffle_preserves_results_and_scans_input_once(
    spark, tmp_path, max_fan_out
):
    records = EDGE_CASE_ROWS + [
        (i % 140, random_text(i, i % 70, vocabulary=3 + i % 4)) for i in range(200)
    ]
    records += [
        (i // 3, f"{random_text(i, 9)} {random_text(0, 12)}") for i in range(600, 660)
    ]
    write_parquet(make_documents_df(spark, records), tmp_path / "docs")
    docs_df = spark.read.parquet(str(tmp_path / "docs"))
    result_df = remove_repeated_passages(docs_df, 5, 1200, max_fan_out)
    rows = (
        (r.doc_id, r.n_words, r.n_removed, split_on_whitespace(r.text))
        for r in result_df.collect()
    )
    assert to_multiset(rows) == to_multiset(brute_force_substring_dedup(records, 5))
    plan = get_physical_plan(result_df).split("Initial Plan")[0]
    assert "relay#" in plan and plan.count("FileScan") == 1


@pytest.mark.parametrize(
    "parts, fan_out, span",
    [(1, 1, 1), (8192, 8192, 1), (8193, 91, 91), (6_250_000, 2500, 2500)],
)
def test_routing_minimizes_hops_and_balances_fan_out(parts, fan_out, span):
    assert Hop.first(parts, max_fan_out=8192) == (parts, fan_out, span)


def test_heavily_duplicated_row_does_not_skew_blocks(spark):
    records = [(1, random_text(1, 20))] + [(2, random_text(1, 30))] * 600
    assigned_df, _ = substrings._assign_blocks(
        make_documents_df(spark, records), 10_000
    )
    assert (
        max(count for _, count in assigned_df.groupBy("block").count().collect()) < 100
    )
    assert run_substring_dedup(spark, records, 13, 10_000) == to_multiset(
        brute_force_substring_dedup(records)
    )


def test_preserves_whitespace_in_remaining_text(spark):
    records = [(1, "a b c"), (2, "  é\ta b\nc\n\nnext  line a b c"), (3, "A b c")]
    result_df = remove_repeated_passages(make_documents_df(spark, records), 3).select(
        "text", "spans"
    )
    deduplicated_row = "  é\tnext  line ", [(1, 4), (6, 9)]
    assert to_multiset(result_df) == to_multiset(
        [("a b c", []), deduplicated_row, ("A b c", [])]
    )


def test_merged_sketch_has_no_false_negatives_and_few_false_positives():
    codes = np.random.default_rng(0).choice(2**32, 60_000, replace=False)
    blocks = [np.sort(codes[:31_000]), np.sort(codes[30_000:])]
    compressed_blocks = [compress_deltas(block) for block in blocks]
    sketches = pa.table({"block": [0, 1], "part": [0, 0], "codes": compressed_blocks})
    merged = substrings._merge_sketches(sketches)
    for block, bitmap in zip(blocks, merged["reply"].to_pylist()):
        flagged = np.unpackbits(np.frombuffer(bitmap, np.uint8))[: len(block)]
        is_duplicate = np.isin(block, codes[30_000:31_000])
        assert flagged[is_duplicate].all()
        assert flagged[~is_duplicate].mean() < 0.02


def test_empty_input_returns_no_rows(spark):
    assert run_substring_dedup(spark, []) == to_multiset([])


def test_query_hashes_remaining_words_and_scans_input_once(spark):
    result_df = queries.repeated_passages(spark, get_data_dir("sf0.01"))
    assert to_multiset(result_df) == to_multiset(
        (*id_and_counts, hashlib.sha256(" ".join(remaining_words).encode()).hexdigest())
        for *id_and_counts, remaining_words in brute_force_substring_dedup(
            sample_rows("documents", "doc_id", "text")
        )
    )
    assert get_physical_plan(result_df).split("Initial Plan")[0].count("FileScan") == 1
