"""Word tokenization and rolling word shingles using only Spark built-in functions.

A word is a run of characters other than ASCII controls, spaces and punctuation. Only A-Z are
lower-cased, so results do not depend on the locale or Unicode version.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    translate,
    when,
    xxhash64,
)

from epitally.llm.documents import document_key, repartition_if_small, sanitize_text

# Java matches explicitly listed characters with a lookup table, twice as fast as testing each range.
_WORD_PATTERN = rf"[{ascii_lowercase}{digits}\x{{80}}-\x{{10FFFF}}]+"


def tokenize_words() -> Column:
    """Split the ``text`` column into an array of words."""
    text = sanitize_text()
    is_ascii = octet_length(text) == F.length(text)
    lowercased = when(is_ascii, lower(text))
    lowercased = lowercased.otherwise(translate(text, ascii_uppercase, ascii_lowercase))
    return regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0)


def position_sequence(length: Column) -> Column:
    """Return the positions 0 to ``length - 1``, or ``[0]`` if that range is empty."""
    return sequence(lit(0), greatest(length, lit(1)) - 1)


def shingle_words(start_col: str, max_width: int) -> list[Column]:
    """Return ``width`` elements of ``words`` from ``start_col``, null-padded to ``max_width``."""
    return [
        when(col("width") > i, get("words", col(start_col) + i))
        for i in range(max_width)
    ]


def phrase_shingles(phrases: DataFrame, width: int) -> DataFrame:
    """Explode ``words`` into one row per shingle, with its ``width``, ``offset`` and ``hash``.

    A phrase shorter than ``width`` yields a single, narrower shingle. ``n_shingles`` is the number
    of rows for the phrase.
    """
    return (
        phrases.withColumn("width", least(size("words"), lit(width)))
        .withColumn("n_shingles", size("words") - col("width") + 1)
        .withColumn("offset", explode(position_sequence(col("n_shingles"))))
        .withColumn("hash", xxhash64("width", *shingle_words("offset", width)))
    )


def get_shingle_widths(shingles: DataFrame) -> list[int]:
    """Collect the distinct widths from :func:`phrase_shingles`; the maximum width bounds their count."""
    return sorted(shingles.agg(collect_set("width")).first()[0]) or [1]


def document_shingles(docs: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Explode documents into one row per word ``position`` and ``width``, with the shingle ``hash``.

    ``is_first`` is true for exactly one row per document, even an empty one. Every row references
    the document's ``words``, which is free as long as the column is dropped before a shuffle.
    """
    # explode_outer stops Spark from inferring a filter that would tokenize every text a second time.
    return (
        repartition_if_small(docs)
        .select(document_key().alias("key"), tokenize_words().alias("words"))
        .withColumn("width", explode_outer(lit(list(widths))))
        .withColumn(
            "position",
            explode_outer(position_sequence(size("words") - col("width") + 1)),
        )
        .select(
            "*",
            size("words").cast("bigint").alias("n_words"),
            xxhash64("width", *shingle_words("position", max(widths))).alias("hash"),
            ((col("position") == 0) & (col("width") == widths[0])).alias("is_first"),
        )
    )
