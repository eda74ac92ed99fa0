"""Validate linear models against NumPy, tree models on held-out data, and reports against their source rows."""

import json
import time
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql.functions import col, expr, lit, when, xxhash64

from dinecast.config import DEFAULT_STUDY
from dinecast.jobs import cities
from dinecast.models import evaluation, forecast, regressors
from dinecast.models.least_squares import fit_least_squares, predict_by_group
from dinecast.operators.rows import filter_location
from dinecast.operators.series import fill_missing_weeks, weekly_demand
from dinecast.plans.features import build_daily_features
from dinecast.plans.panel import (
    MODEL_FEATURES,
    TARGET,
    build_weekly_panel,
    design_matrix,
)
from dinecast.plans.weather import prepare_weather
from dinecast.queries import inputs, predictions
from dinecast.schemas import BUSINESS_WEEK_KEY
from dinecast.workspace import materialize
from tests.support import (
    SMALL_ENSEMBLE_STUDY,
    assert_rows_equal,
    column,
    settings,
    run_duckdb_query,
)


def predict_least_squares(
    train: pd.DataFrame,
    pdf: pd.DataFrame,
    features=MODEL_FEATURES,
    target: str = TARGET,
) -> pd.Series:
    """Fit a NumPy least-squares model on `train` and return its predictions for `pdf`."""
    means = train[list(features)].mean()
    weights = np.linalg.lstsq(
        train[list(features)] - means, train[target] - train[target].mean(), rcond=1e-12
    )[0]
    return (pdf[list(features)] - means) @ weights + train[target].mean()


def rmse(actual: pd.Series, predicted: pd.Series | float) -> float:
    return float(np.sqrt(((actual - predicted) ** 2).mean()))


def scores(actual: pd.Series, predicted: pd.Series) -> tuple[float, float, float]:
    rms_error = rmse(actual, predicted)
    return (
        float((actual - predicted).abs().mean()),
        rms_error,
        float(1 - rms_error**2 / actual.var(ddof=0)),
    )


@pytest.fixture(scope="module")
def matrix(spark, large_data_dir):
    return inputs.design_matrix(spark, large_data_dir, DEFAULT_STUDY)


@pytest.fixture(scope="module")
def weeks(matrix):
    return matrix.toPandas()


@pytest.fixture(scope="module")
def splits(weeks):
    return weeks[weeks.split == "train"], weeks[weeks.split == "test"]


@pytest.fixture(scope="module")
def fitted(matrix):
    return evaluation.train_and_evaluate(matrix)


@pytest.fixture(scope="module")
def scored(fitted):
    return dict(list(fitted.scored.toPandas().groupby("model")))


@pytest.fixture
def fit_times(monkeypatch):
    """Record the start and end time of every fit, keyed by model name."""
    timestamps = {name: [] for name in regressors.MODEL_NAMES}

    def wrap_with_timer(name: str, fit):
        def timed_fit(*args):
            timestamps[name].append(time.monotonic())
            model = fit(*args)
            timestamps[name].append(time.monotonic())
            return model

        return timed_fit

    monkeypatch.setattr(
        regressors, "fit_linear", wrap_with_timer("linear", regressors.fit_linear)
    )
    monkeypatch.setattr(
        RandomForestRegressor,
        "fit",
        wrap_with_timer("forest", RandomForestRegressor.fit),
    )
    monkeypatch.setattr(
        GBTRegressor, "fit", wrap_with_timer("boosted", GBTRegressor.fit)
    )
    return timestamps


def test_least_squares_handles_collinear_constant_and_underdetermined_inputs(
    spark, any_size
):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(rng.normal(size=(3003, 3)), columns=["x", "z", "noise"])
    pdf = pdf.assign(
        twin=2 * pdf.x, constant=0.1, far=pdf.z + 1e6, y=3 * pdf.x - pdf.z + pdf.noise
    )
    pdf["city"] = ["large"] * 2000 + ["medium"] * 1000 + ["two rows"] * 2 + ["one row"]
    features = ["x", "twin", "constant", "far"]
    df = spark.createDataFrame(pdf).repartition(5)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "200"}):
        models = materialize(fit_least_squares(df, features, "y", ["city"]))
    assert_rows_equal(
        models.select("city", "train_rows"), pdf.city.value_counts().items()
    )
    for _, group in (
        predict_by_group(df, models, features, ["city"]).toPandas().groupby("city")
    ):
        np.testing.assert_allclose(
            group.predicted,
            predict_least_squares(group, group, features, "y"),
            atol=1e-6,
        )


def test_linear_model_matches_numpy_least_squares(scored, splits):
    np.testing.assert_allclose(
        scored["linear"].predicted,
        predict_least_squares(splits[0], scored["linear"]),
        atol=1e-6,
    )


@pytest.mark.parametrize("name", regressors.MODEL_NAMES)
def test_model_beats_training_mean_baseline_on_test_year(scored, splits, name):
    (train, test), pdf = splits, scored[name]
    assert len(pdf) == len(test)
    assert rmse(pdf.actual, pdf.predicted) < 0.6 * rmse(
        pdf.actual, train[TARGET].mean()
    )


def test_tree_count_and_depth_match_study_config(fitted, scored, splits):
    forest, boosted = (fitted.models[name].stages[1] for name in regressors.TREE_MODELS)
    assert (len(forest.trees), max(tree.depth for tree in forest.trees)) == (100, 5)
    assert (len(boosted.trees), max(tree.depth for tree in boosted.trees)) == (100, 3)
    assert (
        scored["forest"]
        .predicted.between(splits[0][TARGET].min(), splits[0][TARGET].max())
        .all()
    )


@pytest.mark.parametrize("size", [1, 24, 1000])
def test_tree_sampling_and_regularization_are_independent_of_training_size(
    matrix, size
):
    train = materialize(matrix.orderBy(xxhash64(*BUSINESS_WEEK_KEY)).limit(size))
    models = regressors.fit_models(train, regressors.TREE_MODELS, SMALL_ENSEMBLE_STUDY)
    forest, boosted = (models[name].stages[1] for name in regressors.TREE_MODELS)
    assert (forest.getBootstrap(), forest.getSubsamplingRate()) == (True, 1.0)
    assert (forest.getFeatureSubsetStrategy(), forest.getMinInstancesPerNode()) == (
        "all",
        50,
    )
    assert (boosted.getSubsamplingRate(), boosted.getFeatureSubsetStrategy()) == (
        0.8,
        "0.8",
    )
    assert (boosted.getMinInstancesPerNode(), boosted.treeWeights) == (
        20,
        [1.0, 0.025, 0.025],
    )
    predicted = column(regressors.predict(models["forest"], matrix), "predicted")
    targets = column(train, TARGET)
    assert min(targets) <= min(predicted) and max(predicted) <= max(targets)


def test_tree_predictions_are_independent_of_core_count(matrix, monkeypatch):
    results = []
    for num_cores in (2, 64):
        monkeypatch.setattr(SparkContext, "defaultParallelism", num_cores)
        with settings(
            matrix.sparkSession, {"spark.sql.shuffle.partitions": str(num_cores)}
        ):
            results.append(
                evaluation.train_and_evaluate(
                    matrix, regressors.TREE_MODELS, SMALL_ENSEMBLE_STUDY
                ).scored
            )
    assert_rows_equal(
        *[result.select("model", *BUSINESS_WEEK_KEY, "predicted") for result in results]
    )


def test_tree_models_train_sequentially_and_match_standalone_fits(matrix, fit_times):
    names = ["boosted", "linear", "forest"]
    models = regressors.fit_models(matrix, names, SMALL_ENSEMBLE_STUDY)
    assert list(models) == names
    assert max(fit_times["linear"]) <= min(fit_times["forest"])
    assert max(fit_times["forest"]) <= min(fit_times["boosted"])

    assembled = regressors.assemble_features(matrix)
    for name, fit in {
        "forest": regressors.fit_random_forest,
        "boosted": regressors.fit_boosted_trees,
    }.items():
        model_pair = models[name], fit(assembled, getattr(SMALL_ENSEMBLE_STUDY, name))
        assert_rows_equal(
            *[
                regressors.predict(model, matrix).select(
                    *BUSINESS_WEEK_KEY, "predicted"
                )
                for model in model_pair
            ]
        )


def test_model_comparison_metrics_match_predictions(fitted, scored):
    metrics_by_model = {
        name: scores(pdf.actual, pdf.predicted) for name, pdf in scored.items()
    }
    best_model = max(metrics_by_model, key=lambda name: metrics_by_model[name][2])
    expected = [
        (name, len(scored[name]), *metrics, name == best_model)
        for name, metrics in metrics_by_model.items()
    ]
    assert_rows_equal(evaluation.compare_models(fitted.scored), expected)


def test_model_comparison_prefers_simpler_model_on_tie(spark):
    tied = spark.range(9).selectExpr(
        "explode(array('boosted', 'forest')) AS model",
        "id AS actual",
        "1d AS predicted",
    )
    assert_rows_equal(
        evaluation.compare_models(tied).select("model", "is_best"),
        [("forest", True), ("boosted", False)],
    )


def test_training_is_independent_of_held_out_targets_and_partitioning(matrix):
    perturbed = matrix.withColumn(
        TARGET, when(col("split") == "train", col(TARGET)).otherwise(999)
    ).repartition(3)
    results = [
        evaluation.train_and_evaluate(df, study=SMALL_ENSEMBLE_STUDY).scored
        for df in (matrix, perturbed)
    ]
    assert_rows_equal(
        *[
            result.select("model", *BUSINESS_WEEK_KEY, "predicted")
            for result in results
        ],
        tolerance=1e-7,
    )


def test_feature_importances_detect_synthetic_signal(spark, matrix):
    synthetic = matrix.withColumns(
        {TARGET: (col("temp_avg") > 60).cast("long") * 9, "cuisine_thai": lit(1)}
    )
    models = regressors.fit_models(
        synthetic, regressors.TREE_MODELS, SMALL_ENSEMBLE_STUDY
    )
    for _, group in (
        regressors.feature_importances(spark, models).toPandas().groupby("model")
    ):
        importances = group.set_index("feature").importance
        assert (
            len(importances),
            importances.idxmax(),
            importances["cuisine_thai"],
        ) == (43, "temp_avg", 0)
        assert importances.sum() == pytest.approx(1)


def test_single_training_row_yields_constant_predictions(spark, matrix):
    models = regressors.fit_models(
        matrix.limit(1).withColumn(TARGET, lit(7)), study=SMALL_ENSEMBLE_STUDY
    )
    assert_rows_equal(
        regressors.predict_with_models(models, matrix).select("predicted").distinct(),
        [(7.0,)],
    )
    assert set(column(regressors.feature_importances(spark, models), "importance")) == {
        0
    }


@pytest.mark.parametrize(
    ("query", "keys"),
    [
        (predictions.predicted_demand_by_month, ["month"]),
        (predictions.predicted_demand_by_weather, ["has_rain"]),
        (predictions.predicted_demand_by_week, ["model", "week"]),
    ],
)
def test_mean_demand_matches_saved_predictions(spark, data_dir, tmp_path, query, keys):
    report = query(spark, data_dir, SMALL_ENSEMBLE_STUDY, str(tmp_path))
    saved = pd.read_parquet(tmp_path / "predictions")
    saved["has_rain"] = np.where(saved.has_precipitation == 1, "Rainy Week", "Dry Week")
    expected = saved.groupby(keys).agg(
        rows=("actual", "size"), actual=("actual", "mean"), mean=("predicted", "mean")
    )
    assert len(expected) > 1
    assert_rows_equal(report, expected.reset_index().itertuples(index=False))


def test_residuals_match_saved_predictions(spark, data_dir, tmp_path):
    report = predictions.restaurant_residuals(
        spark, data_dir, SMALL_ENSEMBLE_STUDY, str(tmp_path)
    )
    saved = pd.read_parquet(tmp_path / "predictions")
    expected = [
        (
            business_id,
            len(group),
            group.actual.mean(),
            group.residual.mean(),
            group.residual.abs().mean(),
        )
        + (
            rmse(group.actual, group.predicted),
            (group.residual**2).sum() / (saved.residual**2).sum(),
        )
        for business_id, group in saved.groupby("business_id")
    ]
    assert_rows_equal(report, expected)


def test_actual_vs_predicted_includes_all_test_rows_per_model(spark, data_dir):
    test = (
        run_duckdb_query("design_matrix", data_dir).to_pandas().query("split == 'test'")
    )
    target_range = int(test[TARGET].min()), int(test[TARGET].max())
    rows = test[[*BUSINESS_WEEK_KEY, TARGET]].itertuples(index=False)
    expected = [
        (name, *row, *target_range) for row in rows for name in regressors.MODEL_NAMES
    ]
    assert_rows_equal(
        predictions.actual_vs_predicted(spark, data_dir, SMALL_ENSEMBLE_STUDY).drop(
            "predicted"
        ),
        expected,
    )


def test_top_features_match_highest_saved_importances(spark, data_dir, tmp_path):
    top_features = predictions.tree_feature_importances(
        spark, data_dir, SMALL_ENSEMBLE_STUDY, str(tmp_path)
    )
    saved = pd.read_parquet(tmp_path / "feature_importances")
    ranked = saved.sort_values(["importance", "feature"], ascending=[False, True])
    ranked.insert(1, "position", ranked.groupby("model").cumcount() + 1)
    assert len(saved) == 2 * 43
    assert_rows_equal(
        top_features, ranked[ranked.position <= 15].itertuples(index=False)
    )


def test_per_city_models_match_standalone_fits(spark, odd_data_dir, tmp_path):
    result = predictions.city_demand_models(
        spark, odd_data_dir, output_dir=str(tmp_path)
    ).collect()
    assert {row.city for row in result} >= {"Philadelphia", "Tampa"}
    readings = inputs.load_delivered_weather(spark, odd_data_dir)
    for row in result:
        study = replace(DEFAULT_STUDY, city=row.city, state=row.state)
        weather = prepare_weather(filter_location(readings, row.city, row.state))
        features = build_daily_features(
            *inputs.cohort_demand(spark, odd_data_dir, study), weather
        )
        city_matrix = design_matrix(
            build_weekly_panel(features), study.test_year
        ).toPandas()
        train = city_matrix[city_matrix.split == "train"]
        test = city_matrix[city_matrix.split == "test"]
        assert (row.train_rows, row.test_rows) == (len(train), len(test))
        assert row.train_rmse == pytest.approx(
            rmse(train[TARGET], predict_least_squares(train, train)), abs=1e-6
        )
        saved = cities.read_city_partition(
            spark, str(tmp_path), "predictions", row.city, row.state
        ).toPandas()
        assert (row.mae, row.rmse, row.r2) == pytest.approx(
            scores(saved.actual, saved.predicted)
        )
        assert (
            cities.read_city_partition(
                spark, str(tmp_path), "models", row.city, row.state
            ).count()
            == 1
        )


def test_forecasts_cover_zero_demand_weeks_and_beat_baselines(
    spark, large_data_dir, tmp_path
):
    forecasts = predictions.forecast_week_ahead(
        spark, large_data_dir, output_dir=str(tmp_path)
    )
    dense = (
        run_duckdb_query("dense_weekly_demand", large_data_dir)
        .drop_null()
        .drop_columns("quiet_weeks")
        .to_pandas()
    )
    years = dense.week_start.map(lambda week_start: week_start.isocalendar().year)
    assert_rows_equal(
        forecasts.drop("predicted"), dense[years == 2019].itertuples(index=False)
    )

    pdf = forecasts.toPandas()
    assert (pdf.predicted >= 0).all()
    assert rmse(pdf.actual, pdf.predicted) < rmse(
        pdf.actual, dense[years < 2019][TARGET].mean()
    )
    methods = [
        ("forecaster", pdf.predicted, True),
        ("last_week", pdf.last_week_review_count, False),
    ]
    expected = [
        (name, len(pdf), *scores(pdf.actual, predicted), is_best)
        for name, predicted, is_best in methods
    ]
    assert_rows_equal(forecast.score_forecasts(forecasts), expected)


def test_forecast_features_do_not_leak_current_or_future_weeks(spark, data_dir):
    demand = inputs.cohort_demand(spark, data_dir, DEFAULT_STUDY).demand
    weather = inputs.weather(spark, data_dir)
    cutoff = "DATE '2019-06-03'"
    perturbed_demand = demand.withColumn(
        "daily_review_count", expr(f"daily_review_count + if(date < {cutoff}, 0, 50)")
    )
    perturbed_weather = weather.withColumn(
        "precipitation", expr(f"if(weather_date < {cutoff}, precipitation, 9)")
    )
    perturbed_weather = perturbed_weather.withColumn(
        "temp_avg", expr(f"if(weather_date < {cutoff}, temp_avg, 0)")
    )
    features = [
        forecast.build_forecast_features(
            fill_missing_weeks(weekly_demand(demand_df)), weather_df
        ).where(f"week_start <= {cutoff}")
        for demand_df, weather_df in (
            (demand, weather),
            (perturbed_demand, perturbed_weather),
        )
    ]
    assert_rows_equal(*[df.drop(TARGET) for df in features])
