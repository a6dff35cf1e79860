"""Read, filter and write extracts of the source table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenderlake import schemas
from tenderlake.operators.ranking import top_n
from tenderlake.operators.snapshot import materialize
from tenderlake.session import shuffle_partitions

# Spark format and schema for each extract type.
FORMATS = {
    "parquet": ("parquet", schemas.SOURCE),
    "nested-parquet": ("parquet", schemas.NESTED_SOURCE),
    "json": ("json", schemas.SOURCE),
    "deliveries": ("parquet", schemas.DELIVERY),
}

# Spark's default format would truncate timestamps to milliseconds.
_JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# Spark pads part file numbers to five digits, so names would sort incorrectly beyond this limit.
_MAX_ORDERED_FILES = 100_000


def read_extract(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read source rows from a file or folder using the declared schema."""
    spark_format, schema = FORMATS[file_format]
    # Malformed JSON means the export is corrupt, so fail instead of returning an all-null row.
    return spark.read.load(path, spark_format, schema, mode="FAILFAST")


def write_json_lines(source: DataFrame, path: str, files: int) -> None:
    """Export the source to a new folder as ``files`` JSON Lines files for ``read_extract``."""
    writer = source.select(*schemas.SOURCE.names).repartition(files).write
    writer.option("timestampNTZFormat", _JSON_TIMESTAMP_FORMAT).json(
        path, ignoreNullFields=False
    )


def filter_by_state(source: DataFrame, uf: str) -> DataFrame:
    """Return rows whose raw state code equals ``uf``. The predicate is pushed down to the scan."""
    return source.where(F.col("uf") == F.lit(uf))


def sample_lowest_ids(source: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` rows with the lowest ids as a deterministic sample for debugging."""
    return top_n(source, ["id"], limit)


def write_in_id_order(source: DataFrame, path: str) -> DataFrame:
    """Write rows to a new folder, globally sorted by id when files are read in name order.

    Returns the written rows with a 1-based ``position``, computed from the row count of the
    preceding files and the row's index within its file to avoid a second sort.
    """
    spark = source.sparkSession
    num_files = min(shuffle_partitions(spark), _MAX_ORDERED_FILES)
    source.repartitionByRange(num_files, "id").sortWithinPartitions("id").write.parquet(
        path
    )

    written = spark.read.schema(source.schema).parquet(path)
    written = written.select("*", "_metadata.file_name", "_metadata.row_index")
    row_counts = written.groupBy("file_name").count()
    # This unpartitioned window only processes one row per file.
    offset = F.sum("count").over(Window.orderBy("file_name")) - F.col("count")
    offsets = materialize(row_counts.select("file_name", offset.alias("earlier")))
    position = F.col("earlier") + F.col("row_index") + 1
    return written.join(offsets, "file_name").select(
        position.alias("position"), *source.columns
    )
