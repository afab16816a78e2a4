"""Table definitions, with helpers to read and write a table as a Parquet directory."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


@dataclass(frozen=True)
class Table:
    """A table's schema (column names and SQL types) and storage layout."""

    name: str
    columns: Mapping[str, str]
    required: tuple[str, ...] = ()
    day_column: str | None = None
    cluster_by: tuple[str, ...] = ()

    @property
    def names(self) -> list[str]:
        return list(self.columns)

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )

    def pick(self, *names: str) -> dict[str, str]:
        """Return a subset of the column definitions for reuse in another table."""
        return {name: self.columns[name] for name in names}

    def empty(self, spark: SparkSession) -> DataFrame:
        null_exprs = [
            f"CAST(NULL AS {sql_type}) AS {name}"
            for name, sql_type in self.columns.items()
        ]
        return spark.range(1).selectExpr(*null_exprs).limit(0)

    def from_rows(self, spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
        """Create a small DataFrame from local rows, using Arrow to avoid Python workers."""
        columns = [pa.array(values) for values in zip(*rows)]
        if not columns:
            return self.empty(spark)
        return spark.createDataFrame(
            pa.table(columns, names=self.names), self.schema
        ).coalesce(1)

    def read(self, spark: SparkSession, *paths: str, **options: str) -> DataFrame:
        """Read Parquet with the declared schema to avoid a schema inference job."""
        reader = spark.read.schema(self.schema).options(**options)
        return reader.parquet(*paths).selectExpr(self.names)

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast to the table schema. A null in a partition or required column fails the job."""
        return df.selectExpr(
            [f"{self._conformed(name)} AS {name}" for name in self.columns]
        )

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer that partitions by date and clusters files into sorted key ranges.

        Range partitioning spreads a large day or provider across many tasks. Spark samples the
        range bounds in an extra pass over `df`, so cache it if it is expensive to compute.
        """
        df = self.conform(df)
        if self.day_column is None:
            return df.write
        if not self.cluster_by:
            return df.hint("rebalance", self.day_column).write.partitionBy(
                self.day_column
            )
        sort_columns = [self.day_column, *self.cluster_by]
        clustered_df = df.repartitionByRange(*sort_columns).sortWithinPartitions(
            *sort_columns
        )
        return clustered_df.write.partitionBy(self.day_column)

    def _conformed(self, name: str) -> str:
        cast_expr = f"CAST({name} AS {self.columns[name]})"
        if name not in (*self.required, self.day_column):
            return cast_expr
        return f"coalesce({cast_expr}, raise_error('{self.name}.{name} is required but is null'))"
