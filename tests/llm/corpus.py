"""Small test corpora and helpers. All texts here are synthetic."""

import random
import re
from collections import Counter
from string import ascii_lowercase, ascii_uppercase

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from epitally.sources.tables import create_local_df
from tests.support import get_data_dir

_ASCII_LOWER_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "words",
    "hash",
    "position",
    "block",
    "count",
    "score",
    "fingerprint",
    "copy",
    "_salt",
    "_hash",
    "a.b",
)

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "?! ... 123"),
    (9005, "One"),
    (
        9006,
        "ÉCOLE Straße İstanbul ΟΔΟΣ 東京 \N{GRINNING FACE} a\N{NO-BREAK SPACE}b \x00 \x1c end",
    ),
    (9007, "the same row twice over"),
    (9007, "the same row twice over"),
    (9008, "one id with a first text"),
    (9008, "and with quite another one"),
    (None, "a row that has no id at all"),
    (-5, "a negative id"),
]


def make_documents_df(spark: SparkSession, records: list[tuple]) -> DataFrame:
    """Build a (doc_id, text) DataFrame with extra columns that collide with internal column names."""
    return with_conflicting_columns(
        create_local_df(spark, records, "doc_id bigint, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def random_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER_TABLE)


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sample_rows(table_name: str, *columns: str, scale: str = "sf0.01") -> list[tuple]:
    arrow_table = pq.read_table(
        f"{get_data_dir(scale)}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def to_multiset(rows) -> Counter:
    """Convert rows or a DataFrame to a multiset, ignoring row order but counting duplicates."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value))
            if isinstance(value, (list, tuple))
            else value
        )

    return Counter(
        map(to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )
