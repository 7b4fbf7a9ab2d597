"""SimHash near-duplicate detection with exact pair search using vantage-point trees.

Fingerprints are deduplicated first, so any number of identical copies becomes a single point. The
top levels of each tree are built on a bounded sample and partition all points into overlapping
shards; the rest of the tree is built in a task per shard. The sample only affects shard balance: no
pair is missed, whatever it contains.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    row_number,
    struct,
    xxhash64,
)

from epitally.llm.arrays import values
from epitally.llm.components import connected_components, union_sets
from epitally.llm.documents import (
    join_results,
    document_key,
    repartition_if_small,
    sanitize_text,
    exclude_documents,
)
from epitally.llm.vantage import HALF_MASKS, VantagePointTree, find_near_pairs
from epitally.scaling.joins import skew_aware_join
from epitally.scaling.scratch import checkpoint

_SEED = 42
_SHINGLE_BATCH_SIZE = 65_535
_SAMPLES_PER_SHARD = 256
_MIN_SAMPLES_PER_SHARD = 32


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text as a signed long.

    Words are split on ASCII whitespace, with A-Z lower-cased. A bit is set if it is set in the XXH64
    of more than half of the shingles, counting duplicates. A text shorter than ``shingle_words`` is
    a single shingle, and a text that is null or has no words hashes to 0.
    """

    def compute_simhash(data: bytes | None) -> int:
        words = (data or b"").lower().split()
        shifted = (
            islice(words, i, None) for i in range(min(shingle_words, len(words)))
        )
        hashes = map(
            xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED)
        )
        bit_counts, n_shingles = np.zeros(64, np.int64), 0
        while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
            bits = np.unpackbits(batch.view(np.uint8)).reshape(-1, 64)
            bit_counts += bits.sum(axis=0, dtype=np.uint16)
            n_shingles += len(batch)
        return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])

    @arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([compute_simhash(data) for data in values(texts)], pa.int64())

    return fingerprints(text.cast("binary"))


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, **shard_options: int
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, dropping other columns.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and the
    component id is the minimum id in the connected component. Texts without words share fingerprint
    0 and are connected like any others. Sharing an id does not connect two texts, and a component
    whose ids are all null has a null id. See :func:`find_fingerprint_pairs` for ``shard_options``.
    """
    components = _assign_components(docs, shingle_words, max_distance, shard_options)
    component_id = col("leader.key.doc_id").alias("component_id")
    return components.select("key.doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, **shard_options: int
) -> DataFrame:
    """Keep the row with the minimum id in each component from :func:`find_near_duplicates`.

    All columns are preserved. Rows with the same id and text are deduplicated to one.
    """
    components = _assign_components(docs, shingle_words, max_distance, shard_options)
    is_representative = (col("key") == col("leader.key")).alias("leads")
    duplicate_keys = checkpoint(
        components.groupBy("key", is_representative)
        .count()
        .filter("NOT leads OR count > 1")
    )
    deduplicated = exclude_documents(docs, duplicate_keys)
    repeated_representatives = duplicate_keys.filter("leads").select("key")
    if repeated_representatives.count():
        key_window = Window.partitionBy("key").orderBy(
            xxhash64(col("row").cast("string"))
        )
        ranked = join_results(
            docs, document_key(), repeated_representatives, "left_semi"
        )
        ranked = ranked.withColumn("copy", row_number().over(key_window))
        deduplicated = deduplicated.union(ranked.filter("copy = 1").select("row.*"))
    return deduplicated


def find_fingerprint_pairs(
    fingerprints: DataFrame, max_distance: int = 3, **shard_options: int
) -> DataFrame:
    """Return all ``fingerprint`` pairs ``low < high`` with Hamming ``distance <= max_distance``.

    ``shard_options`` only affects how the work is partitioned: ``shard_rows`` is the target number
    of fingerprints per task, and ``sample_rows`` caps the sample used to plan the shards.
    """

    def find_shard_pairs(shard: pa.Table) -> pa.Table:
        points, half_mask = _extract_shard_points(shard)
        pair_indices = np.hstack(
            [np.empty((2, 0), int), *find_near_pairs(points, half_mask, max_distance)]
        )
        return pa.table(list(points.view(np.int64)[pair_indices]), ["low", "high"])

    points = checkpoint(fingerprints.select("fingerprint").dropna().distinct())
    pairs = _group_by_shard(points, max_distance, **shard_options).applyInArrow(
        find_shard_pairs, "low long, high long"
    )
    return pairs.distinct().withColumn("distance", expr("bit_count(low ^ high)"))


def _assign_components(
    docs: DataFrame, shingle_words: int, radius: int, shard_options: dict
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and component representative (``leader``)."""

    def build_spanning_forest(shard: pa.Table) -> pa.Table:
        """Return at most one edge per point, preserving the shard's connected components."""
        points, half_mask = _extract_shard_points(shard)
        roots = np.arange(len(points))
        for left, right in find_near_pairs(points, half_mask, radius):
            union_sets(roots, left, right)
        signed = points.view(np.int64)
        non_roots = np.flatnonzero(roots != np.arange(len(points)))
        return pa.table({"high": signed[non_roots], "low": signed[roots[non_roots]]})

    fingerprint_col = fingerprint(sanitize_text(), shingle_words).alias("fingerprint")
    fingerprinted = checkpoint(
        repartition_if_small(docs).select(document_key().alias("key"), fingerprint_col)
    )
    sort_key = struct(col("key.doc_id").isNull().alias("lacks_id"), "key")
    points = fingerprinted.groupBy("fingerprint").agg(F.min(sort_key), count("*"))
    points = checkpoint(points.toDF("fingerprint", "leader", "copies"))
    edges = _group_by_shard(points, radius, **shard_options).applyInArrow(
        build_spanning_forest, "high long, low long"
    )

    # Most rows are singleton components. They are their own representative and need no lookup entry.
    roots = connected_components(edges).toDF("fingerprint", "root")
    roots = roots.union(roots.selectExpr("root AS fingerprint", "root").distinct())
    non_singletons = points.join(roots, "fingerprint", "left").filter(
        "copies > 1 OR root IS NOT NULL"
    )
    non_singletons = non_singletons.withColumn("root", coalesce("root", "fingerprint"))
    representatives = non_singletons.groupBy("root").agg(
        F.min("leader").alias("leader")
    )
    representative_lookup = checkpoint(
        non_singletons.select("fingerprint", "root")
        .join(representatives, "root")
        .drop("root")
    )
    members = skew_aware_join(
        fingerprinted, representative_lookup, ["fingerprint"], "left"
    )
    return members.withColumn("leader", coalesce("leader", sort_key))


def _group_by_shard(
    points: DataFrame, radius: int, shard_rows: int = 20_000, sample_rows: int = 250_000
) -> GroupedData:
    """Group distinct, checkpointed fingerprints by the overlapping shards of both trees."""
    if not 0 <= radius <= 64:
        raise ValueError("The distance between fingerprints lies between 0 and 64 bits")
    points = points.select("fingerprint")
    fraction = min(
        1.0, _SAMPLES_PER_SHARD / shard_rows, sample_rows / max(1, points.count())
    )
    sample_df = (
        points.sample(fraction, _SEED)
        .orderBy(xxhash64("fingerprint"))
        .limit(sample_rows)
    )
    sample = sample_df.toArrow()["fingerprint"].to_numpy().view(np.uint64)
    leaf_size = max(_MIN_SAMPLES_PER_SHARD, fraction * shard_rows)
    trees = [
        VantagePointTree(sample, half_mask, radius, leaf_size)
        for half_mask in HALF_MASKS
    ]

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signed = batch["fingerprint"].to_numpy()
            for tree_index, tree in enumerate(trees):
                leaves, members = zip(*tree.leaves(signed.view(np.uint64)))
                shard_ids = (
                    np.repeat(leaves, [len(m) for m in members]) * len(HALF_MASKS)
                    + tree_index
                )
                yield pa.record_batch(
                    {"shard": shard_ids, "fingerprint": signed[np.hstack(members)]}
                )

    return points.mapInArrow(assign_shards, "shard long, fingerprint long").groupBy(
        "shard"
    )


def _extract_shard_points(shard: pa.Table) -> tuple[np.ndarray, int]:
    """Return a shard's fingerprints as uint64, sorted by signed value, and its tree's half mask."""
    points = np.sort(shard["fingerprint"].to_numpy()).view(np.uint64)
    return points, HALF_MASKS[shard["shard"][0].as_py() % len(HALF_MASKS)]
