"""Second pipeline stage: build seven keyed tables and the daily feature export from cleaned CSV files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dinecast.jobs.loading import TableLoader
from dinecast.operators.profiling import duplicate_key_stats
from dinecast.operators.rows import nullify_non_finite, union_all
from dinecast.operators.series import daily_demand
from dinecast.plans.audits import feature_audit
from dinecast.plans.features import build_calendar, join_features
from dinecast.schemas import BUSINESS_DAY_KEY, FEATURES, STUDY_TABLES
from dinecast.session import run_concurrently
from dinecast.sources import files
from dinecast.sources.csv_files import load_csv_in_order, load_csv_typed, write_csv
from dinecast.sources.outputs import write_report
from dinecast.spatial.competition import competition_stats
from dinecast.workspace import scratch_scope

EXPORT_NAME = "features"


class FeatureBuild:
    """Builds `tables/`, `quarantine/`, the CSV export `features/` and a report inside `output_dir`.

    The job depends only on the cleaned files and resets its tables first, so it is safe to rerun after
    a failure at any point.
    """

    def __init__(self, spark: SparkSession, cleaned_dir: str, output_dir: str) -> None:
        self.spark = spark
        self.cleaned_dir = cleaned_dir
        self.output_dir = output_dir
        self.loader = TableLoader(spark, output_dir)
        self.warehouse = self.loader.warehouse

    def run(self) -> None:
        """Run all steps in order."""
        self.reset_tables()
        self.load_inputs()
        self.derive_tables()
        self.publish()

    def reset_tables(self) -> None:
        """Drop and recreate all seven tables."""
        reset_table = self.warehouse.reset_table
        run_concurrently(
            self.spark,
            *[
                partial(reset_table, name, table.schema)
                for name, table in STUDY_TABLES.items()
            ],
        )

    def load_inputs(self) -> None:
        """Load restaurants, reviews and weather, each from the file or directory whose name contains the table name."""

        def read_input(name: str) -> DataFrame:
            path = files.find_by_keyword(self.spark, self.cleaned_dir, name)
            return nullify_non_finite(
                load_csv_in_order(self.spark, path, STUDY_TABLES[name].schema)
            )

        def load_table(name: str) -> None:
            self.loader.load(name, read_input(name), STUDY_TABLES[name].keys)

        with scratch_scope(self.spark):
            reviews_df, *_ = run_concurrently(
                self.spark,
                partial(read_input, "reviews"),
                partial(load_table, "restaurants"),
                partial(load_table, "weather"),
            )
            self.loader.load(
                "reviews",
                reviews_df,
                ["review_id"],
                required=BUSINESS_DAY_KEY,
                parent="restaurants",
            )

    def derive_tables(self) -> None:
        """Populate the daily demand, calendar, competition and feature tables from the loaded tables."""
        table = self.warehouse.table
        insert = self.warehouse.insert_select

        def populate_demand_and_calendar() -> None:
            insert("daily_demand", daily_demand(table("reviews")))
            insert("calendar", build_calendar(table("daily_demand")))

        def populate_competition() -> None:
            insert("competition", competition_stats(table("restaurants")))

        with scratch_scope(self.spark):
            run_concurrently(
                self.spark, populate_demand_and_calendar, populate_competition
            )
        input_dfs = map(
            table, ("daily_demand", "weather", "restaurants", "competition", "calendar")
        )
        insert("features", join_features(*input_dfs))

    def publish(self) -> None:
        """Export the features as CSV and write the audit report."""
        table = self.warehouse.table
        audit_df = feature_audit(
            *map(table, ("restaurants", "daily_demand", "features", "reviews"))
        )
        run_concurrently(
            self.spark,
            partial(write_csv, table("features"), self.output_dir, EXPORT_NAME),
            partial(
                write_report, self.spark, self.output_dir, {"feature_audit": audit_df}
            ),
        )

    def read_export(self) -> DataFrame:
        """Read the exported CSV using the feature schema."""
        return load_csv_typed(self.spark, f"{self.output_dir}/{EXPORT_NAME}", FEATURES)

    def table_sizes(self) -> DataFrame:
        """Return each table's row count and distinct key count, which differ only if duplicates were loaded."""
        return union_all(
            duplicate_key_stats(self.warehouse.table(name), table.keys).select(
                lit(name).alias("table_name"), "row_count", "distinct_keys"
            )
            for name, table in STUDY_TABLES.items()
        )
