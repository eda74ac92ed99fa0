"""The study's three pipeline stages, run individually or end to end. Stages exchange data only through files."""

from pyspark.sql import DataFrame, SparkSession

from dinecast import schemas
from dinecast.config import DEFAULT_STUDY, Study
from dinecast.jobs import ingest
from dinecast.jobs.feature_build import EXPORT_NAME, FeatureBuild
from dinecast.jobs.study import StudyRun
from dinecast.jobs.training import train_and_compare
from dinecast.plans.features import join_weather
from dinecast.queries import inputs
from dinecast.sources.csv_files import write_csv
from dinecast.sources.tables import read_tables
from dinecast.workspace import new_output_path, new_scratch_path


def ingest_and_clean(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Clean the raw delivery into four CSV outputs and return daily demand with restaurant names and weather."""
    output_path = output_dir or new_output_path(spark, "cleaned")
    ingest.ingest_and_clean(
        spark, _unpack_delivery(spark, data_dir), output_path, study
    )
    table_names = ("daily_demand", "restaurants", "weather")
    demand, restaurants, weather = (
        ingest.read_cleaned(spark, output_path, name) for name in table_names
    )
    enriched_demand = join_weather(demand, weather).join(
        restaurants, "business_id", "left"
    )
    return enriched_demand.select(*schemas.DAILY_DEMAND.names, "name", "temp_avg")


def build_daily_features(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Load the archive's cleaned CSV files into keyed tables and return the 51-column feature export."""
    build = _create_feature_build(spark, data_dir, study, output_dir)
    build.run()
    return build.read_export()


def restart_from_cleaned_files(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Simulate failure recovery: stop the feature build after loading, rerun it twice and return the table sizes."""
    interrupted_build = _create_feature_build(spark, data_dir, study, output_dir)
    interrupted_build.reset_tables()
    interrupted_build.load_inputs()
    restarted_build = FeatureBuild(
        spark, interrupted_build.cleaned_dir, interrupted_build.output_dir
    )
    restarted_build.run()
    restarted_build.run()
    return restarted_build.table_sizes()


def train_and_compare_models(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit the three models on the archive's feature export, write their reports and return their metrics."""
    output_path = output_dir or new_output_path(spark, "training")
    write_csv(
        inputs.load_daily_features(spark, data_dir, study), output_path, EXPORT_NAME
    )
    return train_and_compare(spark, f"{output_path}/{EXPORT_NAME}", output_path, study)


def run_all_stages(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the pipeline from raw delivery files to model metrics, stopping after cleaning and then resuming."""
    input_dir = _unpack_delivery(spark, data_dir)
    output_path = output_dir or new_output_path(spark, "study")
    StudyRun(spark, input_dir, output_path, study).run(last_stage="clean")
    resumed_run = StudyRun(spark, input_dir, output_path, study)
    resumed_run.run()
    return resumed_run.summary()


def _unpack_delivery(spark: SparkSession, data_dir: str) -> str:
    input_dir = new_scratch_path(spark, "delivery")
    ingest.unpack_delivery(
        *read_tables(
            spark, data_dir, "business_lines", "review_lines", "weather_lines"
        ),
        input_dir,
    )
    return input_dir


def _create_feature_build(
    spark: SparkSession, data_dir: str, study: Study, output_dir: str | None
) -> FeatureBuild:
    output_path = output_dir or new_output_path(spark, "features")
    cleaned_tables = {
        **inputs.load_cohort_tables(spark, data_dir, study)._asdict(),
        "weather": inputs.weather(spark, data_dir),
    }
    ingest.write_cleaned(spark, cleaned_tables, f"{output_path}/cleaned")
    return FeatureBuild(spark, f"{output_path}/cleaned", output_path)
