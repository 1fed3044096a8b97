"""Set up the warehouse layers and run the pipeline end to end."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from wayledger.jobs.extract import validate_archives, write_raw_tables
from wayledger.jobs.gold import build_gold
from wayledger.jobs.refresh import log_dropped_rows, reconcile, refresh_silver
from wayledger.model import DEFAULT_YEAR, TABLE_SPECS
from wayledger.operators.joins import union_all
from wayledger.plans.gold import GOLD_TABLE
from wayledger.sources.warehouse import Warehouse

LAYER_SCHEMAS = {
    **{spec.raw_table: spec.raw_schema for spec in TABLE_SPECS},
    **{spec.silver_table: spec.silver_schema for spec in TABLE_SPECS},
}


def create_layers(warehouse: Warehouse) -> None:
    """Drop the four Raw and four Silver tables and recreate them empty. Others are unaffected."""
    for table_name, schema in LAYER_SCHEMAS.items():
        warehouse.recreate(table_name, schema)


def describe_layers(warehouse: Warehouse) -> DataFrame:
    """Return one row per catalog column of each Raw and Silver table, with the table row count."""

    def describe_table(table_name: str) -> DataFrame:
        df = warehouse.table(table_name)
        columns_sql = ", ".join(
            f"('{table_name}', {position}, '{column}', '{data_type}')"
            for position, (column, data_type) in enumerate(df.dtypes, start=1)
        )
        return df.agg(count("*").alias("row_count")).selectExpr(
            f"inline(array({columns_sql})) AS (table_name, column_no, column_name, data_type)",
            "row_count",
        )

    return union_all(map(describe_table, LAYER_SCHEMAS))


def stored_rows(warehouse: Warehouse) -> DataFrame:
    """Count ``stored_rows`` in each Raw and Silver table and in Gold; 0 for a missing table."""
    return union_all(
        (
            warehouse.table(table_name)
            if warehouse.has(table_name)
            else warehouse.spark.range(0)
        ).selectExpr(f"'{table_name}' AS table_name", "count(*) AS stored_rows")
        for table_name in [*LAYER_SCHEMAS, GOLD_TABLE]
    )


def run_all_stages(
    warehouse: Warehouse,
    archives_df: DataFrame,
    year: int = DEFAULT_YEAR,
    recreate: bool = True,
    max_failed: int | None = None,
    min_sound: int = 1,
) -> None:
    """Run the pipeline from archives to Gold. Each stage reads the previous stage's stored output.

    The delivery is validated first: if fewer than ``min_sound`` archives are valid or more than
    ``max_failed`` fail, this raises DeliveryRejectedError and no table changes. A failing stage
    also raises, so downstream stages do not run. With ``recreate=False`` the layers are not emptied
    first, and each table keeps its old rows until the new ones are fully written.
    """
    delivery = validate_archives(archives_df, year, max_failed, min_sound)
    if recreate:
        create_layers(warehouse)
    write_raw_tables(warehouse, delivery, year)
    refresh_silver(warehouse)
    log_dropped_rows(reconcile(warehouse))
    build_gold(warehouse)
