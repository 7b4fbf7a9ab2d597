"""Test chunked BPE encoding against unchunked tiktoken output, and check lossless round trips."""

import hashlib
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql.functions import col, lit

from epitally.llm import bpe, queries
from epitally.sources.tables import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    random_text,
    sample_rows,
)
from tests.support import get_data_dir


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_multilingual_vocabulary()


@pytest.fixture(scope="module")
def in_one_piece(vocabulary):
    reference_encoding = tiktoken.Encoding(
        "whole",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: reference_encoding.encode_ordinary(text or "")


def make_chunk_boundary_texts(count: int) -> list[tuple]:
    """Generate texts whose chunk boundaries fall inside contractions, whitespace runs and long words."""
    rng = random.Random(1)
    fragments = [
        "'",
        "'ll",
        "'s",
        "l",
        "re",
        " ",
        "  ",
        "\n",
        "\n\n",
        "a",
        "é",
        "東",
        "7",
        "!",
        "word",
    ]
    fragments += [
        "\N{GRINNING FACE}",
        "\x1c",
        "\x85",
        " ",
        " " * 30,
        "x" * 45,
        "<|endoftext|>",
    ]
    return [
        (i, "".join(rng.choices(fragments, k=rng.randrange(60)))) for i in range(count)
    ]


@pytest.mark.parametrize("chunk, overlap", [(16, 12), (9, 9), (23, 5), (5, 1)])
def test_chunked_encoding_matches_unchunked_encoding(
    spark, vocabulary, in_one_piece, chunk, overlap
):
    records = make_chunk_boundary_texts(300) + EDGE_CASE_ROWS
    encoded_df = bpe.encode(
        make_documents_df(spark, records), vocabulary, chunk, overlap
    )
    assert to_multiset(encoded_df) == to_multiset(
        (doc_id, in_one_piece(text)) for doc_id, text in records
    )


def test_round_trips_very_long_texts_and_words(spark, vocabulary, in_one_piece):
    records = [
        (1, random_text(1, 200_000)),
        (2, "ab" * 40_000 + " end"),
        (3, " " * 70_000 + "x"),
    ]
    encoded_df = bpe.encode(make_documents_df(spark, records), vocabulary)
    decoded_df = encoded_df.select(
        "*", bpe.decode("token_ids", vocabulary).cast("string")
    )
    assert to_multiset(decoded_df) == to_multiset(
        (doc_id, in_one_piece(text), text) for doc_id, text in records
    )


def test_tokenization_matches_tiktoken_across_code_points(
    spark, vocabulary, in_one_piece
):
    code_points = [code for code in range(0x34000) if not 0xD800 <= code < 0xE000]
    records = [
        (
            start,
            "".join(
                f"{chr(code)}'s {chr(code)}1 "
                for code in code_points[start : start + 2000]
            ),
        )
        for start in range(0, len(code_points), 2000)
    ]
    actual = dict(bpe.encode(make_documents_df(spark, records), vocabulary).collect())
    assert [
        hex(start) for start, text in records if actual[start] != in_one_piece(text)
    ] == []


def test_decode_concatenates_partial_utf8_sequences(spark, vocabulary):
    first_id, second_id = (vocabulary.ranks[bytes([byte])] for byte in "é".encode())
    token_id_lists = [
        [first_id],
        [first_id, second_id],
        [],
        None,
        [first_id, None],
        [10**6],
        [-1],
    ]
    tokens_df = create_local_df(
        spark, [(ids,) for ids in token_id_lists], "ids array<int>"
    )
    decoded = [
        row[0] for row in tokens_df.select(bpe.decode("ids", vocabulary)).collect()
    ]
    assert decoded == [b"\xc3", "é".encode(), b"", None, None, None, None]


def test_replaces_invalid_utf8_bytes(spark, vocabulary, in_one_piece):
    invalid_df = spark.range(1).select(
        col("id").alias("doc_id"), lit(b"a\xffb").alias("text")
    )
    assert bpe.encode(invalid_df, vocabulary).first().token_ids == in_one_piece("a�b")


def test_handles_empty_input_and_rejects_invalid_arguments(spark, vocabulary):
    empty_df = make_documents_df(spark, [])
    assert bpe.encode(empty_df, vocabulary).collect() == []
    with pytest.raises(ValueError, match="overlap"):
        bpe.encode(empty_df, vocabulary, chunk_chars=4, overlap_chars=5)
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})


def test_round_trip_query_hashes_token_ids_and_decoded_bytes(spark, in_one_piece):
    def build_expected_row(doc_id, text):
        token_ids = np.array(in_one_piece(text), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (token_ids.tobytes(), text.encode())
        )
        return doc_id, len(token_ids), *digests

    result_df = queries.token_round_trip(spark, get_data_dir("sf0.01"))
    assert to_multiset(result_df) == to_multiset(
        build_expected_row(*row) for row in sample_rows("documents", "doc_id", "text")
    )
