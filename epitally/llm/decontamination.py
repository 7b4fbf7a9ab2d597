"""Detect benchmark passages in documents with a prefix-filtered set similarity join.

Each benchmark item is split into sliding windows, each represented as a set of word shingles with
their offsets. A document span that contains enough of those shingles must contain at least one of
the window's rarest few, called its prefix. Only prefixes are therefore joined to the corpus, and
each match identifies a single candidate span to verify. A Bloom filter prefilters the corpus, which
avoids shuffling all shingles even when the benchmark is too large to broadcast. Only built-in
DataFrame functions are used.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    get,
    greatest,
    lit,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    zip_with,
)

from epitally.llm.documents import exclude_documents
from epitally.llm.shingles import (
    document_shingles,
    phrase_shingles,
    position_sequence,
    get_shingle_widths,
    tokenize_words,
)
from epitally.scaling.bloom import with_bloom_match
from epitally.scaling.joins import skew_aware_join
from epitally.scaling.scratch import checkpoint


class _BenchmarkMatches(NamedTuple):
    """Document lengths, benchmark item windows, and the windows' occurrences in the documents."""

    lengths: DataFrame
    windows: DataFrame
    occurrences: DataFrame


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    shingle_words: int = 3,
    containment: float = 1.0,
    min_percent: float = 5,
) -> DataFrame:
    """Measure how much of each document overlaps the ``benchmark`` (``item_id``, ``text``).

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    It matches a document span of the same length if at least the fraction ``containment`` of its
    shingles appear at the same offsets: 1 requires an exact match, and lower values tolerate
    substituted words.

    Returns one row per document with ``doc_id``, ``n_words``, ``n_hit`` (the number of matched
    words), their half-open word ``spans``, the sorted distinct ``item_ids``, and ``contaminated``,
    which is true if at least one word and at least ``min_percent`` percent of all words match.
    Other columns are dropped.

    Null text has no words, and an item without words matches nothing. Duplicate items count once.
    Items with a null id count towards ``n_hit`` but are omitted from ``item_ids``. Ties in shingle
    frequency are broken by offset.
    """
    matches = _find_matches(docs, benchmark, window_words, shingle_words, containment)
    coverage = _compute_coverage(matches, min_percent).join(
        _collect_items_by_document(matches), "key", "left"
    )
    item_ids = coalesce("item_ids", array()).alias("item_ids")
    return coverage.select(
        "key.doc_id", "n_words", "n_hit", "spans", item_ids, "contaminated"
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    shingle_words: int = 3,
    containment: float = 1.0,
    min_percent: float = 5,
) -> DataFrame:
    """Drop documents that :func:`benchmark_overlap` flags as contaminated, keeping all columns."""
    matches = _find_matches(docs, benchmark, window_words, shingle_words, containment)
    return exclude_documents(
        docs, _compute_coverage(matches, min_percent).filter("contaminated")
    )


def _find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    shingle_words: int,
    containment: float,
) -> _BenchmarkMatches:
    if min(window_words, shingle_words) < 1 or not 0 < containment <= 1:
        raise ValueError(
            "Windows and shingles need a word, and containment lies in (0, 1]"
        )
    windows = checkpoint(_build_item_windows(benchmark, window_words))
    window_shingles = checkpoint(
        phrase_shingles(windows.select("words").distinct(), shingle_words)
    )
    corpus_shingles = document_shingles(docs, get_shingle_widths(window_shingles))
    prefixes = checkpoint(
        _select_prefix_shingles(window_shingles, corpus_shingles, containment)
    )

    # Keep one row per document, plus one per candidate prefix position with its surrounding words.
    context_start = greatest(col("position") - window_words + 1, lit(0))
    context = when(
        col("may_match"), F.slice("words", context_start + 1, 2 * window_words)
    )
    candidates = checkpoint(
        with_bloom_match(corpus_shingles, prefixes, "hash")
        .filter("is_first OR may_match")
        .withColumns({"context_start": context_start, "context": context})
        .select(
            "key", "n_words", "is_first", "hash", "position", "context_start", "context"
        )
    )
    occurrences = checkpoint(
        _find_occurrences(candidates.filter("context IS NOT NULL"), prefixes)
    )
    return _BenchmarkMatches(
        candidates.filter("is_first").select("key", "n_words"), windows, occurrences
    )


def _compute_coverage(matches: _BenchmarkMatches, min_percent: float) -> DataFrame:
    """Compute the matched word positions in each document across all benchmark items."""
    spans = collect_set(struct("start", size("words").alias("length")))
    hits = matches.occurrences.groupBy("key").agg(
        _covered_positions(spans).alias("hit")
    )
    n_hit = size("hit").cast("bigint")
    return (
        matches.lengths.join(hits, "key", "left")
        .withColumn("hit", coalesce("hit", array()))
        .withColumns({"n_hit": n_hit, "spans": _positions_to_spans(col("hit"))})
        .withColumn(
            "contaminated", (n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))
        )
    )


def _collect_items_by_document(matches: _BenchmarkMatches) -> DataFrame:
    """Collect the ``item_ids`` of each document with at least one match.

    Many items may share a passage, such as an instruction. To limit join fan-out, windows with the
    same set of items are grouped, so a document joins to each group's item list once rather than to
    every item at every occurrence.
    """
    item_ids = sort_array(collect_set("item_id")).alias("item_ids")
    window_items = matches.windows.groupBy("words").agg(item_ids)
    window_items = checkpoint(
        window_items.withColumn("group", sha2(to_json("item_ids"), 256))
    )
    matched_groups = skew_aware_join(
        matches.occurrences, window_items.select("words", "group"), ["words"]
    )
    groups = checkpoint(window_items.select("group", "item_ids").distinct())
    doc_items = skew_aware_join(
        matched_groups.select("key", "group").distinct(), groups, ["group"]
    )
    merged_ids = sort_array(array_distinct(flatten(collect_list("item_ids"))))
    return doc_items.groupBy("key").agg(merged_ids.alias("item_ids"))


def _build_item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = benchmark.select("item_id", tokenize_words().alias("words")).filter(
        size("words") > 0
    )
    starts = items.withColumn(
        "start", explode(position_sequence(size("words") - window_words + 1))
    )
    window = F.slice("words", col("start") + 1, window_words)
    return starts.select("item_id", window.alias("words")).distinct()


def _select_prefix_shingles(
    window_shingles: DataFrame, corpus_shingles: DataFrame, containment: float
) -> DataFrame:
    """Select each window's rarest shingles by corpus frequency, one more than a match may miss."""
    counts = (
        with_bloom_match(corpus_shingles, window_shingles, "hash")
        .filter("may_match")
        .groupBy("hash")
        .count()
    )
    by_frequency = Window.partitionBy("words").orderBy(
        asc_nulls_first("count"), "offset"
    )
    return (
        window_shingles.join(counts, "hash", "left")
        .withColumn("needed", ceil(F.round(col("n_shingles") * containment, 9)))
        .withColumn("rank", row_number().over(by_frequency))
        .filter("rank <= n_shingles - needed + 1 AND count > 0")
        .select("hash", "offset", "width", "words", "n_shingles", "needed")
    )


def _find_occurrences(candidates: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Verify candidates and return the document ``key``, ``start`` and window ``words`` per match."""
    start = col("position") - col("offset")
    length = size("words")
    in_bounds = (length <= col("n_words")) & start.between(0, col("n_words") - length)
    start_in_context = start - col("context_start") + 1

    def shingle_matches(offset: Column) -> Column:
        doc_shingle = F.slice("context", start_in_context + offset, col("width"))
        return doc_shingle == F.slice("words", offset + 1, col("width"))

    n_matching = size(F.filter(position_sequence(col("n_shingles")), shingle_matches))
    return (
        skew_aware_join(candidates, prefixes, ["hash"])
        .filter(when(in_bounds, n_matching >= col("needed")))
        .select("key", start.alias("start"), "words")
    )


def _covered_positions(spans: Column) -> Column:
    """Return the sorted, distinct word positions covered by any of the spans."""
    positions = transform(
        spans, lambda s: sequence(s["start"], s["start"] + s["length"] - 1)
    )
    return sort_array(array_distinct(flatten(positions)))


def _positions_to_spans(positions: Column) -> Column:
    """Merge consecutive sorted positions into half-open ``[start, end)`` spans."""
    run_starts = F.filter(
        positions, lambda pos, i: ~get(positions, i - 1).eqNullSafe(pos - 1)
    )
    run_ends = F.filter(
        positions, lambda pos, i: ~get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return zip_with(
        run_starts,
        run_ends,
        lambda first, last: struct(first.alias("start"), (last + 1).alias("end")),
    )
