"""Reading the order-entry source tables.

The only connectors are Parquet files (one folder or file per table) and JDBC
reads of the live source database. Both return DataFrames with the declared
schema, so every downstream operator sees the same types.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.schemas import SOURCE_SCHEMAS, SOURCE_TABLES


def read_source(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one source table from files with its declared schema."""
    schema = SOURCE_SCHEMAS[name]
    return spark.read.schema(schema).format(fmt).load(path)


def read_source_jdbc(
    spark: SparkSession,
    url: str,
    name: str,
    dbtable: str,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read one source table over JDBC and cast it to the declared schema.

    With ``partition_column`` and bounds the read is split into
    ``num_partitions`` parallel range queries, one per executor task, instead of
    a single connection pulling the whole table.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", dbtable)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions or 8)
        )
    df = reader.load()
    schema = SOURCE_SCHEMAS[name]
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class SourceTables(Mapping[str, DataFrame]):
    """The twelve source tables as DataFrames, read lazily from one folder.

    ``SourceTables(spark, base)`` expects ``<base>/<table>.parquet``. A mapping
    of already-built DataFrames can be passed instead with ``frames``; this is
    how a later state of the source, a version window or a micro-batch of
    change files is handed to the same loaders.
    """

    def __init__(
        self,
        spark: SparkSession,
        base: str | None = None,
        frames: Mapping[str, DataFrame] | None = None,
        fmt: str = "parquet",
    ):
        self.spark = spark
        self.base = base
        self.fmt = fmt
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in SOURCE_SCHEMAS:
            raise KeyError(name)
        if name not in self._frames:
            if self.base is None:
                raise KeyError(f"no frame or folder given for source table {name}")
            path = f"{self.base.rstrip('/')}/{name}.{self.fmt}"
            self._frames[name] = read_source(self.spark, path, name, self.fmt)
        return self._frames[name]

    def __iter__(self):
        return iter(SOURCE_TABLES)

    def __len__(self) -> int:
        return len(SOURCE_TABLES)

    def replace(self, **frames: DataFrame) -> SourceTables:
        """A copy with some tables replaced by the given DataFrames."""
        merged = {n: self[n] for n in SOURCE_TABLES if n not in frames}
        merged.update(frames)
        return SourceTables(self.spark, None, merged)
