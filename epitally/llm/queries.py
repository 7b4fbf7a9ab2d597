"""Predefined queries that apply each operator to a full table in a data directory."""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from epitally.llm import (
    bpe,
    decontamination,
    language,
    licenses,
    neighbours,
    pii,
    simhash,
    substrings,
    toxicity,
)
from epitally.llm.documents import limit_arrow_batch_size
from epitally.sources.tables import read_table_with_inferred_schema

SURROGATE_SECRET_CONF = "spark.epitally.surrogateSecret"

_INSECURE_DEFAULT_KEY = "public key for trials"
_RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Licence phrases whose match counts and positions are reported separately.
_BASE_PHRASES = ("mit-phrase", "apache-2-phrase", "cc-by-nc-phrase")


def load_multilingual_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the multilingual byte-level vocabulary from a directory (default ``$TOKENIZER_DIR``)."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return bpe.Vocabulary.from_rank_file(os.path.join(directory, _RANK_FILE))


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's surrogate secret, or an insecure default suitable only for testing."""
    key = spark.conf.get(SURROGATE_SECRET_CONF, None)
    if not key:
        logging.getLogger(__name__).warning(
            "%s is unset: using a public key", SURROGATE_SECRET_CONF
        )
    return key or _INSECURE_DEFAULT_KEY


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    vocabulary = load_multilingual_vocabulary(tokenizer_dir)
    return bpe.encode(_read_documents(spark, data_dir), vocabulary).select(
        "doc_id",
        _array_size("token_ids").alias("n_tokens"),
        sha2(bpe.to_little_endian_bytes("token_ids"), 256).alias("ids_sha256"),
        sha2(bpe.decode("token_ids", vocabulary), 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and summarise the matched items."""
    benchmark = read_table_with_inferred_schema(spark, data_dir, "benchmark")
    return decontamination.benchmark_overlap(
        _read_documents(spark, data_dir), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        sha2(_format_distinct_values(col("item_ids").cast("array<string>")), 256).alias(
            "items_sha256"
        ),
        "contaminated",
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the minimum id in its near-duplicate component."""
    components = simhash.find_near_duplicates(
        _read_documents(spark, data_dir), shingle_words=3, max_distance=3
    )
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained with 20% of the labels held out."""
    docs = _read_documents(spark, data_dir)
    labels = read_table_with_inferred_schema(spark, data_dir, "labels")
    model = toxicity.fit_toxicity_model(docs, labels.filter(~_is_held_out()))
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", _is_held_out(), "score", predicted
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with models trained with 20% of the documents held out."""
    docs = _read_documents(spark, data_dir)
    predictions = language.identify_language(
        docs, language.fit_language_model(docs.filter(~_is_held_out()))
    )
    return predictions.select(
        "doc_id", _is_held_out(), "lang_pred", "score", "cross_entropy", "rejected"
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, and the surrogates' positions."""
    pseudonymised = pii.replace_personal_data(
        _read_documents(spark, data_dir), get_surrogate_key(spark)
    )
    return pseudonymised.select(
        "doc_id", "text", _array_size("entities").alias("n_entities"), "entities"
    )


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences each document mentions, with positions for MIT, Apache 2 and CC BY-NC."""
    base_matches = F.filter("matches", lambda match: match["name"].isin(*_BASE_PHRASES))
    return licenses.scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _array_size(base_matches).alias("n_base"),
        array_min(base_matches["start"]).alias("first_word"),
        array_max(base_matches["start"]).alias("last_word"),
        _format_distinct_values(base_matches["label"]).alias("base_labels"),
        _format_distinct_values(col("matches.label")).alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine similarity for each id divisible by 50."""
    vectors = read_table_with_inferred_schema(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors, vectors.filter("vec_id % 50 = 0"), k=5
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as repeats of earlier documents, and hash the rest."""
    single_spaced = regexp_replace("text", r"[\x09-\x0D ]{2,}|[\x09-\x0D]", " ")
    return substrings.remove_repeated_passages(
        _read_documents(spark, data_dir), window_words=13
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(trim(single_spaced), 256).alias("kept_sha256"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    limit_arrow_batch_size(spark)
    return read_table_with_inferred_schema(spark, data_dir, "documents")


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 5 == 0).alias("held_out")


def _array_size(array_col: Column | str) -> Column:
    return size(array_col).cast("bigint")


def _format_distinct_values(array_col: Column) -> Column:
    return array_join(sort_array(array_distinct(array_col)), ",")
