"""Exact substring deduplication across documents, with a count-min sketch prefilter.

Documents are partitioned once into blocks of bounded size. Then:

1. Each block builds a sparse count-min sketch of its windows. The sketches are merged slice by
   slice, and each block is told which of its windows have an estimated count of two or more. The
   sketch never underestimates, so no duplicate is missed.
2. Only those candidate windows are grouped, by a 128-bit digest of their words, to find the minimum
   document id for each. A block's first occurrence of a candidate is called a claim.
3. Each block removes the windows that also occur in a document with a smaller id.

The number of sketch slices grows with the corpus, so the sketch never saturates and is never
broadcast or collected. A block sends each distinct window only once, so a passage that occurs in
every document does not create a hot key. When there are too many slices for a block to address
directly, relays merge the messages in transit.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from epitally.llm.arrays import (
    is_run_start,
    compress_deltas,
    iter_runs,
    mix64,
    unpack_ascending,
    values,
)
from epitally.llm.documents import sanitize_text
from epitally.llm.relays import (
    ADDRESS_FIELDS,
    REPLY_SCHEMA,
    Hop,
    RelayService,
    route_messages,
)
from epitally.scaling.scratch import checkpoint

# These sketch dimensions give a false positive rate of about 1%.
_SKETCH_DEPTH = 3
_CELLS_PER_WINDOW = 4
_MAX_DOC_ID = 2**63 - 1
_ROW_BYTES = 64

_SKETCH_SCHEMA = pa.schema([*ADDRESS_FIELDS, ("codes", pa.binary())])
_CLAIMS_SCHEMA = pa.schema(
    [*ADDRESS_FIELDS, *((name, pa.binary()) for name in ("digests", "ids", "windows"))]
)
_RESULT_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("n_words", pa.int64()),
        ("n_removed", pa.int64()),
        ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    ]
)


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 13,
    block_bytes: int = 8 << 20,
    max_fan_out: int = 8192,
) -> DataFrame:
    """Remove every word inside a window that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalisation; a window is
    ``window_words`` consecutive words. Windows are matched against the original input, not the
    deduplicated text.

    Returns ``doc_id``, the remaining ``text`` with its whitespace preserved, ``n_words``,
    ``n_removed`` and the removed half-open word ``spans``. Other columns are dropped. Repeats within
    one id are kept, so duplicate rows don't remove each other's text. A null text is treated as
    empty and a null id as the largest id.

    ``block_bytes`` is the amount of text a task processes at a time; it needs about twenty times as
    much memory. A block sends at most ``max_fan_out`` messages per pass. With the defaults, messages
    are sent directly for up to 128 GiB of text, and through one relay, at the cost of an extra
    shuffle, for up to 1 PiB. Neither setting affects the result.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    if max_fan_out < 2:
        raise ValueError("A block must be allowed at least two messages")
    partitioned, n_blocks = _assign_blocks(docs, block_bytes)
    hop = Hop.first(math.ceil(n_blocks / 2), max_fan_out)

    def apply_in_arrow(grouped, func, schema: pa.Schema) -> DataFrame:
        return grouped.applyInArrow(func, from_arrow_schema(schema))

    def group_by_block():
        """Build an identical plan on each call so that all three passes reuse one text shuffle."""
        return partitioned.toDF(*partitioned.columns).groupBy("block")

    def build_sketch(block: pa.Table) -> pa.Table:
        keys = _DocumentBlock(block, window_words).sketch_keys(hop.parts)
        return _build_sketch_slices(hop, block["block"][0].as_py(), keys)

    sketch_service = RelayService(
        _merge_sketches, _forward_sketches, _relay_estimate_replies
    )
    estimates = route_messages(
        apply_in_arrow(group_by_block(), build_sketch, _SKETCH_SCHEMA),
        hop,
        sketch_service,
    ).groupBy("block")
    claims = apply_in_arrow(
        group_by_block().cogroup(estimates),
        partial(_build_block_claims, window_words, hop),
        _CLAIMS_SCHEMA,
    )
    claim_service = RelayService(_resolve_claims, _forward_claims, _relay_claim_replies)
    rejected_claims = route_messages(claims, hop, claim_service).groupBy("block")
    return apply_in_arrow(
        group_by_block().cogroup(rejected_claims),
        partial(_remove_block_repeats, window_words),
        _RESULT_SCHEMA,
    )


def _assign_blocks(docs: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Return each row's ``block``, id and binary text, along with the number of blocks."""
    texts = docs.select(
        col("doc_id").cast("long"), sanitize_text().cast("binary").alias("text")
    )
    content_hash = xxhash64("doc_id", "text")
    content_stats = texts.groupBy(content_hash).agg(
        F.sum(length("text") + _ROW_BYTES), count("*")
    )
    sizes = content_stats.toDF("content", "bytes", "copies")
    total_bytes, max_duplicate_bytes = sizes.selectExpr(
        "sum(bytes)", "max(IF(copies > 1, bytes, 0))"
    ).first()
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(math.ceil((total_bytes or 0) / block_bytes), 2 * parallelism)

    def with_block_id(hash_col: Column) -> DataFrame:
        return texts.select(pmod(hash_col, lit(n_blocks)).alias("block"), "*")

    if (max_duplicate_bytes or 0) <= block_bytes:
        return with_block_id(content_hash), n_blocks
    # Identical rows differ only by position, so checkpoint to keep it stable across passes.
    return checkpoint(with_block_id(xxhash64(monotonically_increasing_id()))), n_blocks


class _DocumentBlock:
    """A block's words, ordered by document id. A window is identified by its first word's index."""

    def __init__(self, docs: pa.Table, window: int):
        # Sort so that word indices are the same in every pass, regardless of input row order.
        sort_keys = [("doc_id", "ascending"), ("text", "ascending")]
        self.order = pc.sort_indices(docs, sort_keys).to_numpy().astype(np.int64)
        self.ids = docs["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()[self.order]
        self.window = window

        texts = docs["text"]
        word_hashes = []
        self._joined = bytearray(b" ")
        for row in self.order:
            words = texts[row].as_py().split()
            word_hashes.append(
                np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
            )
            self._joined += b" ".join([*words, b""])
        self.bounds = np.cumsum([0, *map(len, word_hashes)])
        doc_ends = np.repeat(self.bounds[1:], np.diff(self.bounds))
        self.windows = np.flatnonzero(
            np.arange(window, len(doc_ends) + window) <= doc_ends
        )
        self.hashes = _rolling_hashes(np.concatenate(word_hashes), window)[self.windows]

    def ids_at(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the document id for each word index."""
        return self.ids[np.searchsorted(self.bounds, word_indices, "right") - 1]

    def digests(self, windows: np.ndarray) -> np.ndarray:
        """Return the 128-bit digest of each window's words as two 64-bit columns."""
        text = memoryview(self._joined)
        space_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) == ord(" "))
        spans = map(
            slice,
            memoryview(space_offsets[windows]),
            memoryview(space_offsets[windows + self.window]),
        )
        digests = map(xxhash.xxh3_128_digest, map(text.__getitem__, spans))
        return np.fromiter(digests, "S16", len(windows)).view(np.uint64).reshape(-1, 2)

    def sketch_keys(self, num_partitions: int) -> np.ndarray:
        """Return a key per window: its sketch slice, then the 32-bit code that selects its cells."""
        return (self.hashes % np.uint64(num_partitions << 32)).view(np.int64)


def _rolling_hashes(word_hashes: np.ndarray, window: int) -> np.ndarray:
    n_windows = max(0, len(word_hashes) - window + 1)
    hashes = np.zeros(n_windows, np.uint64)
    for offset, multiplier in enumerate(
        mix64(np.arange(1, window + 1, dtype=np.uint64)) | 1
    ):
        hashes += word_hashes[offset : offset + n_windows] * multiplier
    return mix64(hashes)


def _sketch_key_mask(sorted_keys: np.ndarray) -> np.ndarray:
    """Select the first two occurrences of each key, since only "count >= 2" matters to the sketch."""
    mask = np.ones(len(sorted_keys), bool)
    mask[2:] = sorted_keys[2:] != sorted_keys[:-2]
    return mask


def _min_per_digest(digests: np.ndarray, row_values: np.ndarray) -> np.ndarray:
    """Return, for each row, the minimum of ``row_values`` over all rows with the same digest."""
    order = np.lexsort(digests.T)
    is_group_start = is_run_start(digests[order, 0], digests[order, 1])
    minimums = np.empty_like(row_values)
    minimums[order] = np.minimum.reduceat(
        row_values[order], np.flatnonzero(is_group_start)
    )[np.cumsum(is_group_start) - 1]
    return minimums


def _to_arrow_table(rows: Iterator[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_struct_array(pa.array(rows, pa.struct(schema)))


def _build_replies(messages: pa.Table, payloads: Iterator[bytes]) -> pa.Table:
    return pa.table(
        [messages["block"], messages["part"], list(payloads)], schema=REPLY_SCHEMA
    )


def _unpack_messages(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode and concatenate message payloads, returning the values and the offsets between messages."""
    arrays = [unpack_ascending(packed) for packed in values(column)]
    return np.concatenate(arrays), np.cumsum([len(array) for array in arrays])[:-1]


def _build_sketch_slices(hop: Hop, sender: int, keys: np.ndarray) -> pa.Table:
    """Build a sender's sparse sketch: for each slice, the codes whose cells should be incremented."""
    keys = np.sort(keys)
    keys = keys[_sketch_key_mask(keys)]
    slices = iter_runs((keys >> 32) // hop.span)
    return _to_arrow_table(
        ((sender, part, compress_deltas(keys[run])) for part, run in slices),
        _SKETCH_SCHEMA,
    )


def _forward_sketches(hop: Hop, relay: int, sketches: pa.Table) -> pa.Table:
    return _build_sketch_slices(hop, relay, _unpack_messages(sketches["codes"])[0])


def _merge_sketches(sketches: pa.Table) -> pa.Table:
    """Merge one slice of all sketches and reply to each sender with its candidate duplicate codes."""
    codes, split_offsets = _unpack_messages(sketches["codes"])
    codes = codes.astype(np.uint32)
    index_bits = min(32, (_CELLS_PER_WINDOW * len(codes)).bit_length())
    is_candidate = np.ones(len(codes), bool)
    for multiplier in (
        mix64(np.arange(1, _SKETCH_DEPTH + 1, dtype=np.uint64)).astype(np.uint32) | 1
    ):
        cells = (codes * multiplier) >> (32 - index_bits)
        sorted_cells = np.sort(cells)
        counters = np.zeros(1 << index_bits, np.uint8)
        np.add.at(counters, sorted_cells[_sketch_key_mask(sorted_cells)], np.uint8(1))
        is_candidate &= counters[cells] >= 2
    return _build_estimate_replies(sketches, np.split(is_candidate, split_offsets))


def _relay_estimate_replies(
    hop: Hop, sketches: pa.Table, estimates: pa.Table
) -> pa.Table:
    keys, split_offsets = _unpack_messages(sketches["codes"])
    return _build_estimate_replies(
        sketches, np.split(_is_repeat_candidate(hop, keys, estimates), split_offsets)
    )


def _build_estimate_replies(
    sketches: pa.Table, candidate_masks: list[np.ndarray]
) -> pa.Table:
    return _build_replies(
        sketches, (np.packbits(mask).tobytes() for mask in candidate_masks)
    )


def _is_repeat_candidate(hop: Hop, keys: np.ndarray, estimates: pa.Table) -> np.ndarray:
    """Flag the keys that may be duplicates, according to the replies to :func:`_build_sketch_slices`."""
    order = np.argsort(keys)
    keys = keys[order]
    replies = dict(zip(values(estimates["part"]), values(estimates["reply"])))
    is_candidate = np.ones(len(keys), bool)
    for part, run in iter_runs((keys >> 32) // hop.span):
        sent_indices = order[run][_sketch_key_mask(keys[run])]
        is_candidate[sent_indices] = np.unpackbits(
            np.frombuffer(replies[part], np.uint8)
        )[: len(sent_indices)]
    return is_candidate


def _build_block_claims(
    window: int, hop: Hop, docs: pa.Table, estimates: pa.Table
) -> pa.Table:
    """Build a claim for the block's first occurrence of each candidate duplicate window."""
    block = _DocumentBlock(docs, window)
    block_id = docs["block"][0].as_py()
    candidates = block.windows[
        _is_repeat_candidate(hop, block.sketch_keys(hop.parts), estimates)
    ]
    return _deduplicate_claims(
        hop, block_id, block.digests(candidates), block.ids_at(candidates), candidates
    )


def _deduplicate_claims(
    hop: Hop, sender: int, digests: np.ndarray, doc_ids: np.ndarray, windows: np.ndarray
) -> pa.Table:
    """Keep one claim per digest. The sender must number its ``windows`` in ``doc_ids`` order."""
    parts = digests[:, 0] % np.uint64(hop.parts) // np.uint64(hop.span)
    first_indices = np.flatnonzero(_min_per_digest(digests, windows) == windows)
    first_indices = first_indices[np.argsort(parts[first_indices], kind="stable")]

    def encode_payload(indices: np.ndarray) -> tuple[bytes, bytes, bytes]:
        return (
            digests[indices].tobytes(),
            compress_deltas(doc_ids[indices]),
            compress_deltas(windows[indices]),
        )

    claims = (
        (sender, part, *encode_payload(first_indices[run]))
        for part, run in iter_runs(parts[first_indices])
    )
    return _to_arrow_table(claims, _CLAIMS_SCHEMA)


class _ClaimBatch:
    """The decoded and concatenated claims from several messages."""

    def __init__(self, messages: pa.Table):
        digest_bytes = b"".join(values(messages["digests"]))
        self.digests = np.frombuffer(digest_bytes, np.uint64).reshape(-1, 2)
        self.ids, self._cuts = _unpack_messages(messages["ids"])
        self._messages = messages

    def by_id(self) -> np.ndarray:
        return np.argsort(self.ids, kind="stable")

    def leading(self) -> np.ndarray:
        """Flag the claims with the minimum document id for their digest in this batch."""
        return _min_per_digest(self.digests, self.ids) == self.ids

    def losses(self, is_accepted: np.ndarray) -> pa.Table:
        """Build a reply to each sender listing the windows of its rejected claims."""
        windows_by_sender = map(unpack_ascending, values(self._messages["windows"]))
        rejections = zip(windows_by_sender, np.split(~is_accepted, self._cuts))
        return _build_replies(
            self._messages,
            (
                compress_deltas(windows[is_rejected])
                for windows, is_rejected in rejections
            ),
        )


def _forward_claims(hop: Hop, relay: int, messages: pa.Table) -> pa.Table:
    claims = _ClaimBatch(messages)
    order = claims.by_id()
    ranks = np.arange(len(order))
    return _deduplicate_claims(
        hop, relay, claims.digests[order], claims.ids[order], ranks
    )


def _resolve_claims(messages: pa.Table) -> pa.Table:
    """Reply to each sender with its claimed windows that also occur under a smaller document id."""
    claims = _ClaimBatch(messages)
    return claims.losses(claims.leading())


def _relay_claim_replies(hop: Hop, messages: pa.Table, beaten: pa.Table) -> pa.Table:
    """Accept a claim if it has its digest's minimum id here and the forwarded claim was accepted."""
    claims = _ClaimBatch(messages)
    not_rejected = np.ones(len(claims.ids), bool)
    not_rejected[claims.by_id()[_unpack_messages(beaten["reply"])[0]]] = False
    return claims.losses(
        claims.leading() & _min_per_digest(claims.digests, not_rejected)
    )


def _remove_block_repeats(window: int, docs: pa.Table, beaten: pa.Table) -> pa.Table:
    block = _DocumentBlock(docs, window)
    is_duplicate = np.zeros(block.bounds[-1], bool)
    for packed in values(beaten["reply"]):
        is_duplicate[unpack_ascending(packed)] = True

    # Remove a window repeated within the block if its first occurrence is removed or has a smaller id.
    order = np.argsort(block.hashes)
    is_group_start = is_run_start(block.hashes[order])
    repeated = block.windows[order[~(is_group_start & np.roll(is_group_start, -1))]]
    first_occurrences = _min_per_digest(block.digests(repeated), repeated)
    is_duplicate[repeated] = is_duplicate[first_occurrences] | (
        block.ids_at(first_occurrences) < block.ids_at(repeated)
    )

    removal_mask = is_duplicate.copy()
    for offset in range(1, window):
        removal_mask[offset:] |= is_duplicate[:-offset]
    doc_ids, texts = docs["doc_id"], docs["text"]
    doc_masks = zip(block.order, np.split(removal_mask, block.bounds[1:-1]))
    return _to_arrow_table(
        (
            (doc_ids[i].as_py(), *_remove_words(texts[i].as_py(), mask))
            for i, mask in doc_masks
        ),
        _RESULT_SCHEMA,
    )


def _remove_words(
    text: bytes, removal_mask: np.ndarray
) -> tuple[bytes, int, int, list[tuple[int, int]]]:
    """Remove the flagged words from a text, each with its trailing whitespace."""
    if not removal_mask.any():
        return text, len(removal_mask), 0, []
    data = np.frombuffer(b" " + text, np.uint8)
    is_whitespace = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    word_starts = np.append(
        np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:]), len(text)
    )
    span_bounds = np.flatnonzero(
        np.diff(removal_mask, prepend=False, append=False)
    ).tolist()
    offsets = [0, *word_starts[span_bounds].tolist(), len(text)]
    remaining_text = b"".join(
        text[start:stop] for start, stop in zip(offsets[::2], offsets[1::2])
    )
    return (
        remaining_text,
        len(removal_mask),
        int(removal_mask.sum()),
        list(zip(span_bounds[::2], span_bounds[1::2])),
    )
