"""Test license matching by diagonal voting against brute-force search and on edited notices."""

import random

from epitally.llm.license_templates import NOTICES, PHRASES
from epitally.llm.licenses import TEMPLATE_SCHEMA, scan_licenses
from epitally.sources.tables import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    tokenize_words,
    random_text,
    with_conflicting_columns,
)

MIT_WORDS = tokenize_words(NOTICES[0].text)


def brute_force_license_matches(records, templates):
    phrases = {
        (name, label, tuple(tokenize_words(text))) for name, label, text, _ in templates
    }
    for doc_id, text in records:
        words = tuple(tokenize_words(text))
        yield doc_id, len(words), sorted(
            (pos, pos + len(phrase), name, label, 1.0)
            for name, label, phrase in phrases
            for pos in range(len(words))
            if phrase and words[pos : pos + len(phrase)] == phrase
        )


def matches(spark, *texts):
    rows = (
        scan_licenses(make_documents_df(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    return [
        [(m.name, m.start, m.end, round(m.score, 2)) for m in row.matches]
        for row in rows
    ]


def test_phrase_occurrences_match_brute_force(spark, either_size):
    rng = random.Random(4)
    fragments = [
        "cc",
        "by",
        "nc",
        "CC BY-NC",
        "under the",
        "MIT\nLicense.",
        "under the MIT",
        "la",
        "é",
    ]
    records = EDGE_CASE_ROWS + [
        (i, " ".join(rng.choices(fragments, k=i % 30))) for i in range(200)
    ]
    templates = [
        *PHRASES,
        PHRASES[0],
        ("echo", "x", "la la la la", 1.0),
        ("none", "x", None, 0.5),
    ]
    templates += [("word", None, "One", None), ("pair", "x", "la é", 1.0)]
    records.append((300, "la " * 9))
    templates_df = with_conflicting_columns(
        create_local_df(spark, templates, TEMPLATE_SCHEMA)
    )
    result_df = scan_licenses(make_documents_df(spark, records), templates_df)
    assert to_multiset(result_df) == to_multiset(
        brute_force_license_matches(records, templates)
    )


def test_matches_edited_notices_by_merging_neighbouring_diagonals(spark):
    with_insertion = MIT_WORDS[:15] + ["and", "for", "good"] + MIT_WORDS[15:]
    with_deletion = MIT_WORDS[:20] + MIT_WORDS[24:36] + ["replaced"] + MIT_WORDS[37:]
    word_lists = [
        ["intro", *MIT_WORDS],
        with_insertion,
        with_deletion,
        with_deletion + ["and", "again"] + with_insertion,
    ]
    n_words = len(MIT_WORDS)
    partial_score = round((n_words - 5) / n_words, 2)
    assert matches(spark, *map(" ".join, word_lists)) == [
        [("mit-notice", 1, n_words + 1, 1.0)],
        [("mit-notice", 0, n_words + 3, 1.0)],
        [("mit-notice", 0, n_words - 4, partial_score)],
        [
            ("mit-notice", 0, n_words - 4, partial_score),
            ("mit-notice", n_words - 2, 2 * n_words + 1, 1.0),
        ],
    ]


def test_ignores_fragmented_reordered_and_partial_notices(spark):
    fragmented = MIT_WORDS[:24] + random_text(1, 40).split() + MIT_WORDS[24:]
    reordered = [
        w
        for i in range(0, len(MIT_WORDS), 8)
        for w in MIT_WORDS[i + 4 : i + 8] + MIT_WORDS[i : i + 4]
    ]
    assert matches(spark, *map(" ".join, [fragmented, reordered, MIT_WORDS[:25]])) == [
        [],
        [],
        [],
    ]


def test_finds_phrase_at_end_of_very_long_text(spark):
    text = f"{random_text(2, 300_000)}\nAll rights reserved."
    assert matches(spark, text) == [[("reserved-phrase", 300_000, 300_003, 1.0)]]


def test_handles_empty_documents_or_templates(spark):
    assert matches(spark) == []
    result_df = scan_licenses(
        make_documents_df(spark, EDGE_CASE_ROWS),
        create_local_df(spark, [], TEMPLATE_SCHEMA),
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force_license_matches(EDGE_CASE_ROWS, [])
    )
