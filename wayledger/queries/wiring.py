"""Setup helpers shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from wayledger.jobs.refresh import refresh_silver
from wayledger.plans.silver import LazySilver
from wayledger.sources.dataset import Dataset
from wayledger.sources.warehouse import Warehouse
from wayledger.specs import TableSpec


def build_lazy_silver(spark: SparkSession, data_dir: str) -> LazySilver:
    """Build a Silver layer that is computed lazily from the raw tables in ``data_dir``."""
    return LazySilver(Dataset(spark, data_dir))


def resolve_warehouse(spark: SparkSession, database: str | None) -> Warehouse:
    """Return the warehouse for ``database``, or a new scratch warehouse if none is given."""
    return Warehouse(spark, database) if database else Warehouse.scratch(spark)


def build_silver_warehouse(
    spark: SparkSession, data_dir: str, *child_specs: TableSpec
) -> Warehouse:
    """Build a scratch warehouse with the Silver tables for trips and ``child_specs``."""
    warehouse = Warehouse.scratch(spark)
    refresh_silver(warehouse, Dataset(spark, data_dir), child_specs)
    return warehouse


def materialize_table(name: str, df: DataFrame) -> DataFrame:
    """Write ``df`` to the table ``name`` in a scratch warehouse and read it back."""
    warehouse = Warehouse.scratch(df.sparkSession)
    warehouse.replace(name, df)
    return warehouse.table(name)
