"""Byte-level BPE: encode text to token ids in overlapping chunks, and decode ids to bytes.

The split pattern has no lookbehind, so once two overlapping chunks share a pre-token boundary, the
later chunk splits exactly as the full text would, regardless of where it starts. Long texts are
split into chunks, pre-tokenised in parallel, stitched at these shared boundaries, and then encoded.
"""

import base64
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    lag,
    lead,
    length,
    lit,
    posexplode_outer,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    substr,
    when,
)

from epitally.llm.arrays import values
from epitally.llm.documents import document_key, repartition_if_small, sanitize_text
from epitally.llm.pretokens import Splitter, compile_splitter

# The pre-tokenisation pattern of the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A boundary this close to the end of a chunk may be a truncation artefact, e.g. "'ll" cut to "'l".
_BOUNDARY_MARGIN_CHARS = 4
# About 10 MB. Python workers are reused, so the cache reaches this size in each worker of an executor.
_MAX_CACHED_PRETOKENS = 80_000
_MAX_CACHED_PRETOKEN_LENGTH = 64


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to rank (also the token id), with a pre-tokenisation pattern.

    The pattern must cover every character and must not use lookbehind or capturing groups.
    """

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def from_rank_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a local ``.tiktoken`` file. Ranks ship with tasks, so executors don't need the file."""
        with open(path, "rb") as rank_file:
            entries = [line.split() for line in rank_file if line.strip()]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for every row, identical to encoding without chunking.

    Special tokens are neither added nor recognised. Null or empty text produces no tokens, and other
    columns are dropped. Text that fits in one chunk is encoded directly, without stitching. Chunk
    sizes never affect the result: chunks with no shared boundary in their overlap, e.g. inside a
    very long word, are merged before encoding.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("The overlap must be positive and no longer than a chunk")
    texts = repartition_if_small(docs).select("doc_id", sanitize_text().alias("text"))
    is_long = length("text") > chunk_chars + overlap_chars
    splitter = compile_splitter(vocabulary.pattern)
    encode_udf = _make_encoder_udf(vocabulary, splitter)
    short_docs = texts.filter(~is_long).select(
        "doc_id", encode_udf("text", lit(0)).alias("token_ids")
    )

    chunks = _split_into_chunks(texts.filter(is_long), chunk_chars, overlap_chars)
    segments = _stitch_chunks(chunks, splitter, chunk_chars, overlap_chars)
    sorted_segments = sort_array(collect_list(struct("segment", "ids")))
    long_docs = (
        segments.repartition("key", "segment")
        .select(
            "key", "copies", "segment", encode_udf("text", "lookahead").alias("ids")
        )
        .groupBy("key", "copies")
        .agg(flatten(sorted_segments["ids"]).alias("token_ids"))
        .withColumn("copy", explode(sequence(lit(1), "copies")))
        .select("key.doc_id", "token_ids")
    )
    return short_docs.unionByName(long_docs)


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to a binary column of the concatenated token bytes.

    A token may contain a partial character, so only the full result is valid text; cast it to a
    string. Returns null if the array is null or contains a null or unknown id.
    """
    token_by_id = {rank: token for token, rank in vocabulary.ranks.items()}
    tokens = pa.array(
        [token_by_id.get(rank) for rank in range(max(token_by_id) + 1)], pa.binary()
    )

    def decode_ids(ids: pa.Array | None) -> bytes | None:
        if ids is None:
            return None
        try:
            parts = tokens.take(ids)
        except pa.ArrowIndexError:
            return None
        return pc.binary_join(pa.ListArray.from_arrays([0, len(parts)], parts), b"")[
            0
        ].as_py()

    @arrow_udf("binary")
    def decode_udf(batch: pa.Array) -> pa.Array:
        return pa.array(
            (decode_ids(ids.values) for ids in batch), pa.binary(), size=len(batch)
        )

    return decode_udf(token_ids)


def to_little_endian_bytes(token_ids: Column | str) -> Column:
    """Serialise token ids as little-endian uint32 in one binary value, the format trainers read."""

    def serialize_ids(ids: pa.Array | None) -> bytes | None:
        return (
            None
            if ids is None or ids.null_count
            else ids.to_numpy().astype("<u4").tobytes()
        )

    @arrow_udf("binary")
    def serialize_udf(batch: pa.Array) -> pa.Array:
        return pa.array(
            (serialize_ids(ids.values) for ids in batch), pa.binary(), size=len(batch)
        )

    return serialize_udf(token_ids)


def _split_into_chunks(
    texts: DataFrame, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Split texts into numbered, overlapping chunks distributed across tasks.

    Chunks of duplicate rows are deduplicated per input partition, with the count in ``copies``.
    """

    @arrow_udf("array<string>")
    def split_udf(batch: pa.Array) -> pa.Array:
        chunks = (
            [
                text[start : start + chunk_chars + overlap_chars]
                for start in range(0, len(text) - overlap_chars, chunk_chars)
            ]
            for text in values(batch)
        )
        return pa.array(chunks, pa.list_(pa.string()), size=len(batch))

    numbered_chunks = posexplode_outer(split_udf("text")).alias("number", "chunk")
    key = document_key().withField("partition", spark_partition_id())
    chunks = texts.select(key.alias("key"), "text").select("key", numbered_chunks)
    return chunks.groupBy("key", "number", "chunk").agg(count("*").alias("copies"))


def _stitch_chunks(
    chunks: DataFrame, splitter: Splitter, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Stitch chunks into segments that start and end at shared pre-token boundaries (seams).

    Each segment's ``text`` includes ``lookahead`` extra characters of trailing context.
    """

    @arrow_udf("struct<head: array<int>, tail: array<int>>")
    def boundaries_udf(batch: pa.Array) -> pa.Array:
        heads, tails = [], []
        for chunk in values(batch):
            offsets = np.cumsum([0, *map(len, splitter.pieces(chunk))])
            heads.append(offsets[offsets < overlap_chars])
            tails.append(
                offsets[
                    (offsets >= chunk_chars)
                    & (offsets < len(chunk) - _BOUNDARY_MARGIN_CHARS)
                ]
                - chunk_chars
            )
        fields = [pa.array(field, pa.list_(pa.int32())) for field in (heads, tails)]
        return pa.StructArray.from_arrays(fields, ["head", "tail"])

    doc_window = Window.partitionBy("key").orderBy("number")
    shared_boundaries = array_intersect(
        "boundaries.tail", lead("boundaries.head").over(doc_window)
    )
    start_offset = coalesce("seam_before", lit(0))
    merges_with_next = (
        col("seam").isNull() & lead("number").over(doc_window).isNotNull()
    )
    part = substr(
        "chunk",
        start_offset + 1,
        when(merges_with_next, chunk_chars).otherwise(chunk_chars + overlap_chars)
        - start_offset,
    )
    parts = sort_array(collect_list(struct("number", "part")))["part"]
    return (
        chunks.withColumn("boundaries", boundaries_udf("chunk"))
        .withColumn("seam", array_min(shared_boundaries))
        .withColumn("seam_before", lag("seam").over(doc_window))
        .withColumns({"segment": count("seam_before").over(doc_window), "part": part})
        .groupBy("key", "copies", "segment")
        .agg(
            array_join(parts, "").alias("text"),
            coalesce(overlap_chars - F.max("seam"), lit(0)).alias("lookahead"),
        )
    )


class _PretokenCache(dict):
    """Cache from pre-token to its token ids as packed int32 bytes. Runs BPE on a cache miss."""

    def __init__(self, vocabulary: Vocabulary):
        self._merger = tiktoken.Encoding(
            "pieces",
            pat_str=r"(?s).+",
            mergeable_ranks=vocabulary.ranks,
            special_tokens={},
        )

    def __missing__(self, pretoken: str) -> bytes:
        ids = array("i", self._merger.encode_ordinary(pretoken)).tobytes()
        if len(self) >= _MAX_CACHED_PRETOKENS:
            self.clear()
        if len(pretoken) <= _MAX_CACHED_PRETOKEN_LENGTH:
            self[pretoken] = ids
        return ids


def _make_encoder_udf(
    vocabulary: Vocabulary, splitter: Splitter
) -> Callable[..., Column]:
    """Build a UDF that encodes a text, using its last ``lookahead`` characters only as context."""

    @arrow_udf("array<int>")
    def encode_udf(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        encode_pretoken = _PretokenCache(vocabulary).__getitem__
        for texts, lookaheads in batches:
            ids, offsets = bytearray(), [0]
            for text, lookahead in zip(values(texts), values(lookaheads)):
                ids += b"".join(map(encode_pretoken, splitter.pieces(text, lookahead)))
                offsets.append(len(ids) // 4)
            yield pa.ListArray.from_arrays(offsets, np.frombuffer(ids, np.int32))

    return encode_udf
