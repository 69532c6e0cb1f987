"""Reading the input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lienflow import schemas
from lienflow.sources import fs


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(schemas.INPUT_SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the tables of one data folder, each read with its declared schema."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.INPUT_SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)


def scan_control_table(index: DataFrame) -> DataFrame:
    """The filing index as the control table for work selection: every stored row, unchanged."""
    return index.select("document_id", "filing_type_id", "action_type")


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read ``<root>/<name>.parquet`` as a stream with its declared schema.

    A table stored as a folder is streamed as is, so files added to it later are picked up by
    the next run; a table stored as a single file is streamed from its parent folder with a
    file-name filter, because a file stream source needs a folder.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schemas.INPUT_SCHEMAS[name])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root.rstrip("/"))


def read_control_table_jdbc(
    spark: SparkSession, url: str, table: str, name: str, properties: dict[str, str] | None = None,
    column: str = "document_id", lower_bound: int | None = None, upper_bound: int | None = None,
    num_partitions: int = 1,
) -> DataFrame:
    """Read a control table (``filing_index`` or ``stage_tracker``) from a database over JDBC.

    With bounds and ``num_partitions`` > 1 the read is split into ranges of ``column`` read in
    parallel. Filters applied afterwards reach the database as a WHERE clause. Columns are cast
    to the declared schema of ``name``, so the rest of the library sees the same types as for
    Parquet tables. More than one partition without bounds is an error: the whole table would
    come through a single connection.
    """
    if num_partitions > 1 and (lower_bound is None or upper_bound is None):
        raise ValueError("a read in several partitions needs lower_bound and upper_bound")
    props = dict(properties or {})
    if num_partitions > 1:
        df = spark.read.jdbc(url, table, column=column, lowerBound=lower_bound, upperBound=upper_bound,
                             numPartitions=num_partitions, properties=props)
    else:
        df = spark.read.jdbc(url, table, properties=props)
    schema = schemas.INPUT_SCHEMAS[name]
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
