"""Streaming model scoring of restaurant-weeks."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sqrt, try_divide, zeroifnull
from pyspark.sql.streaming import DataStreamReader

from dinecast import schemas
from dinecast.models.regressors import predict
from dinecast.schemas import DOUBLE, LONG, PREDICTIONS
from dinecast.sources.versioned import AppendTable
from dinecast.streaming.inbox import FileStreamJob

_ERROR_SUMS_SCHEMA = schemas.columns(
    scored_rows=LONG, absolute_error=DOUBLE, squared_error=DOUBLE
)
_RUNNING_ERRORS_SCHEMA = schemas.columns(
    _ERROR_SUMS_SCHEMA, batch=LONG, mae=DOUBLE, rmse=DOUBLE
)


class WeeklyScoringStream(FileStreamJob):
    """Scores Parquet files of design-matrix rows with a saved model, which is never retrained.

    Appends the scored rows to `predictions`, and one row of cumulative error metrics per batch to `running_errors`.
    """

    def __init__(
        self, spark: SparkSession, inbox: str, output_dir: str, model_path: str
    ) -> None:
        super().__init__(spark, inbox, output_dir)
        self.model = PipelineModel.load(model_path)
        self.predictions = AppendTable(spark, f"{output_dir}/predictions", PREDICTIONS)
        self.running_errors = AppendTable(
            spark, f"{output_dir}/running_errors", _RUNNING_ERRORS_SCHEMA
        )

    def source(self, reader: DataStreamReader) -> DataFrame:
        return predict(
            self.model, reader.schema(schemas.DESIGN_MATRIX).parquet(self.inbox)
        ).select(*PREDICTIONS.names)

    def process(self, batch_df: DataFrame, version: int) -> None:
        self.predictions.append(batch_df, version)
        error = col("actual") - col("predicted")
        errors = batch_df.select(lit(1), F.abs(error), error * error).toDF(
            *_ERROR_SUMS_SCHEMA.names
        )
        prev_sums = self.running_errors.read(
            after=version - 2, up_to=version - 1
        ).select(*_ERROR_SUMS_SCHEMA.names)
        sums = prev_sums.union(errors).agg(
            *[zeroifnull(F.sum(name)).alias(name) for name in _ERROR_SUMS_SCHEMA.names]
        )
        metrics = {
            "batch": lit(version).cast("long"),
            "mae": try_divide("absolute_error", "scored_rows"),
            "rmse": sqrt(try_divide("squared_error", "scored_rows")),
        }
        self.running_errors.append(sums.withColumns(metrics), version)
