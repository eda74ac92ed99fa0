"""Tests that results are unaffected by repeated executor loss, which drops shuffle files and cached blocks."""

import pytest

from dinecast.config import BoostingSettings
from dinecast.models.regressors import assemble_features, fit_boosted_trees, predict
from dinecast.queries import series
from dinecast.schemas import BUSINESS_WEEK_KEY
from tests.support import assert_rows_equal, losing_executors


def test_boosting_subsampling_is_deterministic_under_executor_loss(spark, data_dir):
    matrix_df = series.design_matrix(spark, data_dir)
    settings = BoostingSettings(trees=15)
    baseline_model = fit_boosted_trees(assemble_features(matrix_df), settings)
    with losing_executors(spark):
        recovered_model = fit_boosted_trees(assemble_features(matrix_df), settings)
    assert_rows_equal(
        *[
            predict(model, matrix_df).select(*BUSINESS_WEEK_KEY, "predicted")
            for model in (recovered_model, baseline_model)
        ]
    )
