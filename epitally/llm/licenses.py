"""Licence text detection using diagonal voting.

Each rolling word k-gram of a document is joined to the template k-grams on its hash. Every match
votes for a diagonal, defined as its document position minus its template offset. An exact copy of a
template puts all votes on one diagonal, while inserted or deleted words shift later votes to a
nearby one. Neighbouring diagonals are therefore merged, and spans with enough votes are verified.
"""

from bisect import bisect_left

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    flatten,
    lag,
    least,
    lit,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from epitally.llm.arrays import values
from epitally.llm.license_templates import TEMPLATES
from epitally.llm.shingles import (
    document_shingles,
    phrase_shingles,
    shingle_words,
    get_shingle_widths,
    tokenize_words,
)
from epitally.scaling.joins import skew_aware_join
from epitally.scaling.scratch import checkpoint
from epitally.sources.tables import create_local_df

TEMPLATE_SCHEMA = "name string, label string, text string, min_score double"

_SPAN_TYPE = pa.struct([(name, pa.int64()) for name in ("start", "end", "n_matched")])


def load_builtin_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in phrases and notices as a DataFrame, extensible with custom templates."""
    return create_local_df(spark, TEMPLATES, TEMPLATE_SCHEMA)


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame | None = None,
    gram_words: int = 3,
    max_drift: int = 8,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and licence ``matches`` for each row, dropping other columns.

    ``templates`` follows :data:`TEMPLATE_SCHEMA`. Matching ignores punctuation and ASCII case. Each
    match has a half-open word span from ``start`` to ``end``, the template's ``name`` and ``label``,
    and a ``score`` of at least ``min_score``: the fraction of the template's words that appear in
    order in the span. A ``min_score`` of 1 or null requires an exact match and finds every
    occurrence, including overlapping ones. Other templates tolerate insertions or deletions of up
    to ``max_drift`` words at any one position, capped at a quarter of the template's length.

    Matches are sorted by span and name. Null or empty texts have no matches, templates without
    words match nothing, and duplicate templates count once.
    """
    if gram_words < 1:
        raise ValueError("A k-gram needs at least one word")
    templates = (
        load_builtin_templates(docs.sparkSession) if templates is None else templates
    )
    template_ngrams = checkpoint(_build_template_ngrams(templates, gram_words))
    ngram_text = concat_ws(" ", *shingle_words("position", gram_words)).alias("seen")
    doc_ngrams = document_shingles(
        docs, get_shingle_widths(template_ngrams.select("template.width"))
    )
    doc_ngrams = doc_ngrams.select(
        "key", "n_words", "is_first", "position", "hash", ngram_text
    )
    joined = skew_aware_join(doc_ngrams, template_ngrams, ["hash"], "left").where(
        "is_first OR offset IS NOT NULL"
    )
    joined = checkpoint(joined.drop("hash"))

    spans = _verify_bands(
        _merge_diagonals(joined.where("offset IS NOT NULL"), max_drift)
    )
    match = struct("span.start", "span.end", "template.name", "template.label", "score")
    matches = spans.groupBy("key").agg(sort_array(collect_list(match)).alias("matches"))
    return (
        joined.where("is_first")
        .join(matches, "key", "left")
        .select("key.doc_id", "n_words", coalesce("matches", array()).alias("matches"))
    )


def _build_template_ngrams(templates: DataFrame, gram_words: int) -> DataFrame:
    min_score = coalesce("min_score", lit(1.0)).alias("min_score")
    tokenized = templates.select(
        "name", "label", min_score, tokenize_words().alias("words")
    ).distinct()
    size_cols = size("words").alias("length"), "width", "n_shingles"
    template = struct(
        "name", "label", "min_score", xxhash64("words").alias("id"), *size_cols
    )
    ngram_text = concat_ws(" ", *shingle_words("offset", gram_words))
    ngrams = phrase_shingles(tokenized.where(size("words") > 0), gram_words)
    return ngrams.select(
        "hash", "offset", template.alias("template"), ngram_text.alias("expected")
    )


def _merge_diagonals(votes: DataFrame, max_drift: int) -> DataFrame:
    """Merge neighbouring diagonals into bands and keep those with enough ``votes`` to match.

    A diagonal with a vote for every k-gram is a full copy and is not merged with its neighbours.
    """
    vote = struct(
        "position", "offset", (col("seen") == col("expected")).alias("is_true")
    )
    diagonal = (col("position") - col("offset")).alias("diagonal")
    diagonal_window = Window.partitionBy("key", "template", "is_whole").orderBy(
        "diagonal"
    )
    allowed_drift = least(lit(max_drift), col("template.length") / 4)
    is_within_drift = (
        col("diagonal") - lag("diagonal").over(diagonal_window) <= allowed_drift
    )
    return (
        votes.groupBy("key", "template", diagonal)
        .agg(collect_set(vote).alias("votes"))
        .withColumn("is_whole", size("votes") == col("template.n_shingles"))
        .where("is_whole OR template.min_score < 1")
        .repartition("key")
        .withColumn("opens", when(is_within_drift & ~col("is_whole"), 0).otherwise(1))
        .withColumn("band", F.sum("opens").over(diagonal_window))
        .groupBy("key", "template", "is_whole", "band")
        .agg(flatten(collect_list("votes")).alias("votes"))
        .where("size(votes) * template.width / template.length >= template.min_score")
    )


def _verify_bands(bands: DataFrame) -> DataFrame:
    """Keep the bands that reach ``min_score`` on their actual words, ignoring hash collisions."""

    @arrow_udf(from_arrow_type(_SPAN_TYPE))
    def find_span_udf(votes: pa.Array, widths: pa.Array) -> pa.Array:
        return pa.array(
            list(map(_find_aligned_span, values(votes), values(widths))), _SPAN_TYPE
        )

    # Wrapping the span in a generator stops the filter from evaluating the UDF a second time.
    return (
        bands.withColumn(
            "span", explode(array(find_span_udf("votes", "template.width")))
        )
        .withColumn("score", col("span.n_matched") / col("template.length"))
        .where("span.n_matched > 0 AND score >= template.min_score")
    )


def _find_aligned_span(votes: list[dict], width: int) -> tuple[int, int, int]:
    """Return the start, end and matched word count of the longest increasing subsequence of votes.

    The subsequence must increase in both document position and template offset.
    """
    verified_votes = sorted(
        (v["position"], -v["offset"]) for v in votes if v["is_true"]
    )
    # For each subsequence length, track the smallest final offset and that subsequence's span.
    tail_offsets, spans = [], []
    for position, neg_offset in verified_votes:
        offset = -neg_offset
        length = bisect_left(tail_offsets, offset)
        span = position, position + width, width
        if length:
            start, end, n_matched = spans[length - 1]
            n_added = min(
                width, offset - tail_offsets[length - 1], position + width - end
            )
            span = start, position + width, n_matched + n_added
        tail_offsets[length : length + 1], spans[length : length + 1] = [offset], [span]
    return spans[-1] if spans else (0, 0, 0)
