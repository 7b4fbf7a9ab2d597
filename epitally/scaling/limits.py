"""Size checks that guard broadcasts, collects and large window partitions."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from epitally.errors import SizeLimitError
from epitally.functions.columns import quoted

MAX_BROADCAST_BYTES_KEY = "spark.epitally.maxBroadcastBytes"
MAX_GROUP_ROWS_KEY = "spark.epitally.maxGroupRows"
MAX_LOCAL_ROWS_KEY = "spark.epitally.maxLocalRows"

_DEFAULT_LIMITS = {
    MAX_BROADCAST_BYTES_KEY: 32 << 20,
    MAX_GROUP_ROWS_KEY: 1_000_000,
    MAX_LOCAL_ROWS_KEY: 1_000_000,
}
_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)


def limit(spark: SparkSession, config_key: str) -> int:
    """Return the limit set for ``config_key`` in the session config, or its default."""
    return int(spark.conf.get(config_key, str(_DEFAULT_LIMITS[config_key])))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(df: DataFrame) -> bool:
    """Scan a stored or checkpointed DataFrame and return whether it is small enough to broadcast."""
    fields = df.schema.fields
    row_size_exprs = [f"{8 * (len(fields) + 1)}L"] + [
        f"coalesce(octet_length(CAST({quoted(field.name)} AS STRING)), 0)"
        for field in fields
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES)
    ]
    size_bytes = df.selectExpr(f"sum({' + '.join(row_size_exprs)})").first()[0]
    return (size_bytes or 0) <= limit(df.sparkSession, MAX_BROADCAST_BYTES_KEY)


def collect_with_size_check(df: DataFrame, description: str) -> list[Row]:
    """Collect ``df`` to the driver, raising ``SizeLimitError`` if it exceeds the row limit.

    Intended for tables whose size is bounded by the region register.
    """
    max_rows = limit(df.sparkSession, MAX_LOCAL_ROWS_KEY)
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise SizeLimitError(
            f"There are more than {max_rows} {description}; see {MAX_LOCAL_ROWS_KEY}"
        )
    return rows
