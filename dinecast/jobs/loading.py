"""Load rows into keyed tables and quarantine constraint violations."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from dinecast.functions.dates import parse_date
from dinecast.functions.values import null_if_empty
from dinecast.operators import constraints
from dinecast.operators.rows import union_all
from dinecast.session import run_concurrently
from dinecast.sources.outputs import write_table
from dinecast.sources.warehouse import Warehouse
from dinecast.workspace import materialize, scratch_scope


class TableLoader:
    """Loads valid rows into `output_dir/tables` and writes rejected rows to `output_dir/quarantine`."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.warehouse = Warehouse(spark, f"{output_dir}/tables")
        self.quarantine_dir = f"{output_dir}/quarantine"

    def load(
        self,
        table_name: str,
        df: DataFrame,
        key_cols: Sequence[str],
        required: Sequence[str] = (),
        parent: str | None = None,
    ) -> DataFrame:
        """Append valid rows to an empty table and return the quarantined rows.

        The rejection reason is the first match among 'missing_key', 'missing_value', 'unknown_business' and
        'duplicate_key'. `parent` names the table referenced by the `business_id` foreign key.
        """
        checked_df = constraints.enforce_not_null(df, key_cols)
        checked_df = constraints.enforce_not_null(checked_df, required, "missing_value")
        if parent is not None:
            checked_df = constraints.enforce_foreign_key(
                checked_df, self.warehouse.table(parent), "business_id"
            )
            checked_df = materialize(checked_df.select("src_pos", *key_cols, "reason"))
        valid_df, rejected_df = constraints.split_valid_and_rejected(
            df, constraints.enforce_primary_key(checked_df, key_cols)
        )
        _, quarantined_df = run_concurrently(
            df.sparkSession,
            partial(self.warehouse.insert_select, table_name, valid_df),
            partial(write_table, rejected_df, self.quarantine_dir, table_name),
        )
        return quarantined_df


def load_archive(
    businesses: DataFrame, reviews: DataFrame, weather_days: DataFrame, output_dir: str
) -> DataFrame:
    """Recreate and load a table for each unfiltered dataset in the raw archive, and return the rejected rows."""
    spark = businesses.sparkSession
    loader = TableLoader(spark, output_dir)

    def reload_table(
        table_name: str, df: DataFrame, key_col: str, parent: str | None = None
    ) -> DataFrame:
        loader.warehouse.reset_table(table_name, df.schema)
        rejected_df = loader.load(table_name, df, [key_col], parent=parent)
        key_value = col(key_col).cast("string").alias("key_value")
        return rejected_df.select(
            lit(table_name).alias("source_table"), "src_pos", key_value, "reason"
        )

    businesses = businesses.withColumn("business_id", null_if_empty("business_id"))
    reviews = reviews.withColumn("review_id", null_if_empty("review_id"))
    with scratch_scope(spark):
        rejected_dfs = run_concurrently(
            spark,
            partial(reload_table, "businesses", businesses, "business_id"),
            partial(
                reload_table,
                "weather_days",
                weather_days.withColumn("day", parse_date("time")),
                "day",
            ),
        )
        return union_all(
            [
                *rejected_dfs,
                reload_table("reviews", reviews, "review_id", parent="businesses"),
            ]
        )
