"""Read input tables with their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from skyvigil.schemas import Table


def create_empty_df(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame with the schema of `table`. Spark optimizes away joins and unions with it."""
    null_columns = ", ".join(
        f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in table.types.items()
    )
    return spark.sql(f"SELECT {null_columns} WHERE false")


@dataclass(frozen=True)
class DataFolder:
    """A folder that holds each input table as a Parquet file or folder `<name>.parquet`."""

    spark: SparkSession
    path: str

    def location(self, table: Table) -> str:
        """Return the path of `table`."""
        return f"{self.path}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        """Read `table` with its declared schema."""
        return self.spark.read.schema(table.ddl).parquet(self.location(table))
