"""Test the prefix-filtered join against a brute-force search of every window at every position."""

import math

import pytest

from epitally.llm.decontamination import benchmark_overlap, decontaminate
from epitally.sources.tables import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    tokenize_words,
    random_text,
    with_conflicting_columns,
)
from tests.support import measured_stages


def make_benchmark_df(spark, items):
    return with_conflicting_columns(
        create_local_df(spark, items, "item_id bigint, text string")
    )


def brute_force_contamination(
    records, items, window_size=13, shingle_size=3, containment=1.0
):
    windows = [
        (item_id, words[start : start + window_size])
        for item_id, words in (
            (item_id, tokenize_words(text)) for item_id, text in items
        )
        if words
        for start in range(max(1, len(words) - window_size + 1))
    ]
    for doc_id, text in records:
        words, hit_positions, item_ids = tokenize_words(text), set(), set()
        for item_id, window in windows:
            width = min(shingle_size, len(window))
            offsets = range(len(window) - width + 1)
            for pos in range(len(words) - len(window) + 1):
                n_matches = sum(
                    words[pos + i : pos + i + width] == window[i : i + width]
                    for i in offsets
                )
                if n_matches >= math.ceil(containment * len(offsets)):
                    hit_positions |= set(range(pos, pos + len(window)))
                    item_ids |= {item_id} - {None}
        span_starts = sorted(
            pos for pos in hit_positions if pos - 1 not in hit_positions
        )
        span_ends = sorted(
            pos + 1 for pos in hit_positions if pos + 1 not in hit_positions
        )
        is_contaminated = 0 < len(words) <= 20 * len(hit_positions)
        yield doc_id, len(words), len(hit_positions), list(
            zip(span_starts, span_ends)
        ), sorted(item_ids), is_contaminated


BENCHMARK_ITEMS = [
    (1, random_text(1, 30)),
    (1, random_text(1, 30)),
    (10, random_text(1, 16) + " and its own end"),
    (2, "one"),
    (3, "Same, ROW!"),
    (4, "École straße"),
    (5, "ÉCOLE STRAßE"),
    (6, "x " * 20),
    (None, "has no id"),
    (7, None),
    (8, "..."),
]
RECORDS = EDGE_CASE_ROWS + [
    (1, random_text(1, 30).upper().replace(" ", ",\n")),
    (
        2,
        f"{random_text(2, 40)} {random_text(1, 13)} {random_text(3, 9)} {random_text(1, 20)}",
    ),
    (3, random_text(1, 12)),
    (4, " ".join(reversed(random_text(1, 30).split()))),
    (5, "x " * 50),
    (6, f"{random_text(1, 13)} {random_text(4, 247)}"),
    (7, f"{random_text(1, 13)} {random_text(4, 248)}"),
    (8, " ".join(random_text(1, 30).split()[18:])),
]


def test_edge_case_documents_and_items_match_brute_force(spark, either_size):
    result_df = benchmark_overlap(
        make_documents_df(spark, RECORDS), make_benchmark_df(spark, BENCHMARK_ITEMS)
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force_contamination(RECORDS, BENCHMARK_ITEMS)
    )


@pytest.mark.parametrize(
    "size, shingle, containment", [(5, 2, 1.0), (8, 1, 0.75), (9, 2, 0.5)]
)
def test_finds_all_matches_with_high_frequency_shingles(
    spark, size, shingle, containment
):
    records = [(i, random_text(i, i % 40, vocabulary=3)) for i in range(80)]
    items = [(i, random_text(100 + i, 4 + i, vocabulary=3)) for i in range(9)]
    docs_df = make_documents_df(spark, records)
    result_df = benchmark_overlap(
        docs_df, make_benchmark_df(spark, items), size, shingle, containment
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force_contamination(records, items, size, shingle, containment)
    )


def test_finds_passage_at_end_of_very_long_text(spark):
    docs_df = make_documents_df(
        spark, [(1, f"é {random_text(9, 300_000)} {random_text(1, 30)}")]
    )
    result_df = benchmark_overlap(
        docs_df, make_benchmark_df(spark, BENCHMARK_ITEMS[:1])
    )
    assert to_multiset(result_df) == to_multiset(
        [(1, 300_031, 30, [(300_001, 300_031)], [1], False)]
    )


def test_passage_shared_by_many_items_does_not_cause_join_explosion(spark):
    def measure_cpu_time(n_items):
        items_df = make_benchmark_df(
            spark, [(i, random_text(1, 60)) for i in range(n_items)]
        )
        with measured_stages(spark) as stages:
            actual = to_multiset(
                benchmark_overlap(docs_df, items_df).select("n_hit", "item_ids")
            )
        assert actual == to_multiset([(1200, list(range(n_items)))] * 50)
        return sum(stage.executorCpuTime() for stage in stages)

    docs_df = make_documents_df(
        spark, [(i, f"{random_text(1, 60)} " * 20) for i in range(50)]
    )
    assert 3 * measure_cpu_time(1) > measure_cpu_time(1000)


def test_drops_only_contaminated_rows_and_preserves_columns(spark, either_size):
    docs_df = make_documents_df(spark, RECORDS)
    result_df = decontaminate(docs_df, make_benchmark_df(spark, BENCHMARK_ITEMS))
    clean_rows = [
        row
        for row, overlap in zip(
            RECORDS, brute_force_contamination(RECORDS, BENCHMARK_ITEMS)
        )
        if not overlap[-1]
    ]
    assert result_df.columns == docs_df.columns
    assert to_multiset(result_df.select("doc_id", "text")) == to_multiset(clean_rows)
    assert {6, 7} & {doc_id for doc_id, _ in clean_rows} == {7}


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        benchmark_overlap(
            make_documents_df(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    result_df = benchmark_overlap(
        make_documents_df(spark, RECORDS), make_benchmark_df(spark, [])
    )
    assert to_multiset(result_df) == to_multiset(brute_force_contamination(RECORDS, []))
