"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the full output of the previous stage. All stages except the last preserve the input columns. Every
stage accepts an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length, sha2, size

from epitally.llm import bpe, decontamination, language, pii, simhash
from epitally.llm.documents import limit_arrow_batch_size
from epitally.llm.queries import load_multilingual_vocabulary, get_surrogate_key
from epitally.scaling.scratch import new_scratch_path
from epitally.session import create_session_builder
from epitally.sources.tables import read_table_with_inferred_schema


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus's labeled languages.

    The language models are trained on rows with a ``lang`` label, and the filter applies to labeled
    and unlabeled rows alike. If no row is labeled, every document containing a letter is kept.
    """
    limit_arrow_batch_size(spark)
    return language.filter_identified(docs, language.fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the lowest id in each near-duplicate cluster.

    Exact duplicate rows are reduced to one. Null and empty texts form a single cluster.
    """
    limit_arrow_batch_size(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Documents without words are kept."""
    return decontamination.decontaminate(
        docs, read_table_with_inferred_schema(spark, sf_dir, "benchmark")
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values. No rows are dropped, and null texts stay null."""
    limit_arrow_batch_size(spark)
    pseudonymized_df = pii.replace_personal_data(
        docs, get_surrogate_key(spark), spans_column=None
    )
    if "n_chars" in docs.columns:
        text_length = length("text").cast(docs.schema["n_chars"].dataType)
        pseudonymized_df = pseudonymized_df.withColumn(
            "n_chars", coalesce(text_length, "n_chars")
        )
    return pseudonymized_df


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document into ``token_ids``, with a token count and decoded-bytes SHA-256.

    A null text produces no tokens.
    """
    limit_arrow_batch_size(spark)
    vocabulary = load_multilingual_vocabulary()
    return bpe.encode(docs, vocabulary).withColumns(
        {
            "n_tokens": size("token_ids").cast("bigint"),
            "decoded_sha256": sha2(bpe.decode("token_ids", vocabulary), 256),
        }
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("pii_surrogates", replace_personal_data),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is written as Parquet to shared storage and read back, so losing an
    executor recomputes at most part of one stage.
    """
    docs = read_table_with_inferred_schema(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_df.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the tokens")
    args = parser.parse_args()
    run(
        create_session_builder("corpus-pipeline").getOrCreate(), args.data
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
