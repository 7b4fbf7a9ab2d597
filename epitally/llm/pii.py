"""Pseudonymization of personal data and secrets, with surrogates consistent across the corpus.

Entities map one-to-one to surrogates, so two mentions match after replacement if and only if they
matched before. A candidate surrogate is rejected and regenerated if it collides with another
entity's surrogate or with an original value anywhere in the corpus.
"""

from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    inline_outer,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from epitally.llm.arrays import values
from epitally.llm.documents import (
    join_results,
    document_key,
    repartition_if_small,
    sanitize_text,
)
from epitally.llm.entities import find_mentions
from epitally.llm.surrogates import match_mention_format, generate_surrogate
from epitally.scaling.joins import skew_aware_join, semi_join
from epitally.scaling.scratch import checkpoint

_SPAN_FIELDS = [("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]
_MENTIONS_TYPE = pa.list_(pa.struct([*_SPAN_FIELDS, ("value", pa.string())]))
_REWRITE_RESULT_TYPE = pa.struct(
    [("text", pa.string()), ("entities", pa.list_(pa.struct(_SPAN_FIELDS)))]
)


def replace_personal_data(
    docs: DataFrame, key: str, spans_column: str | None = "entities"
) -> DataFrame:
    """Replace PII in ``text`` with surrogates and list their character spans and kinds in a new column.

    Detects email, IP and MAC addresses; phone, card, bank account and social security numbers;
    access keys and tokens; private keys; password assignments; and names that follow a title or a
    common given name. A surrogate preserves the entity's kind, script, gender, format and checksum
    validity. Keep ``key`` secret, since anyone who has it can test guesses at the original values.
    The checkpoint directory contains original values while the job runs.

    The output is deterministic for a given key and corpus. In a different corpus, only surrogates
    that collide there change. Null texts, texts without entities and other columns are unchanged.
    """
    if not key:
        raise ValueError("Surrogates need a key")
    mentions = checkpoint(_extract_mentions(repartition_if_small(docs)))
    surrogate_table = _build_surrogate_table(
        mentions.select("kind", "value").distinct(), key.encode()
    )
    edit = struct("start", "end", "kind", "surrogate")
    edits = skew_aware_join(mentions, surrogate_table, ["kind", "value"]).groupBy("key")
    edits = edits.agg(sort_array(collect_set(edit)).alias("edits"))

    @arrow_udf(from_arrow_type(_REWRITE_RESULT_TYPE))
    def apply_edits_udf(texts: pa.Array, edit_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(_apply_edits, values(texts), values(edit_lists)),
            _REWRITE_RESULT_TYPE,
            size=len(texts),
        )

    # Send only the texts that have edits to the Python worker.
    rewritten = apply_edits_udf(
        when(col("edits").isNotNull(), sanitize_text("row.text")), "edits"
    )
    row = col("row").withField("text", coalesce("new.text", "row.text"))
    if spans_column:
        row = row.withField(spans_column, col("new.entities"))
    edited = join_results(docs, document_key(), edits).select(
        "row", rewritten.alias("new")
    )
    return edited.select(row.alias("row")).select("row.*")


def _extract_mentions(docs: DataFrame) -> DataFrame:
    @arrow_udf(from_arrow_type(_MENTIONS_TYPE))
    def find_mentions_udf(texts: pa.Array) -> pa.Array:
        return pa.array(list(find_mentions(texts)), _MENTIONS_TYPE)

    doc_mentions = docs.select(
        document_key().alias("key"),
        find_mentions_udf(sanitize_text()).alias("mentions"),
    )
    return doc_mentions.select("key", inline_outer("mentions")).where(
        "kind IS NOT NULL"
    )


def _build_surrogate_table(entities: DataFrame, key: bytes) -> DataFrame:
    """Map each ``kind`` and ``value`` to a unique ``surrogate`` that matches no original value."""

    @arrow_udf("string")
    def generate_surrogate_udf(
        kinds: pa.Array, originals: pa.Array, attempts: pa.Array
    ) -> pa.Array:
        rows = zip(values(kinds), values(originals), values(attempts))
        return pa.array([generate_surrogate(key, *row) for row in rows], pa.string())

    pending = checkpoint(entities)
    reserved = pending.select(col("value").alias("surrogate"))
    surrogate_table = None
    for attempt in count():
        candidate = generate_surrogate_udf("kind", "value", lit(attempt)).alias(
            "surrogate"
        )
        candidates = checkpoint(
            pending.select(candidate, struct("kind", "value").alias("entity"))
        )
        # Reserved values get a null entity, which sorts first and outranks any colliding candidate.
        collisions = semi_join(reserved, candidates.select("surrogate"))
        combined = candidates.unionByName(collisions, allowMissingColumns=True)
        rank = row_number().over(Window.partitionBy("surrogate").orderBy("entity"))
        ranked = combined.withColumn("wins", rank == 1).where("entity IS NOT NULL")
        ranked = checkpoint(ranked.select("entity.*", "surrogate", "wins"))

        assigned = ranked.where("wins").drop("wins")
        pending = ranked.where("NOT wins")
        surrogate_table = (
            assigned
            if surrogate_table is None
            else surrogate_table.unionByName(assigned)
        )
        reserved = reserved.unionByName(assigned.select("surrogate"))
        if not pending.count():
            return surrogate_table


def _apply_edits(
    text: str | None, edits: list[dict] | None
) -> tuple[str | None, list[tuple]]:
    if edits is None:
        return None, []
    parts, spans, prev_end, shift = [], [], 0, 0
    for start, end, kind, surrogate in map(dict.values, edits):
        replacement = match_mention_format(text[start:end], kind, surrogate)
        parts += text[prev_end:start], replacement
        spans.append((start + shift, start + shift + len(replacement), kind))
        prev_end = end
        shift = shift + len(replacement) - (end - start)
    return "".join([*parts, text[prev_end:]]), spans
