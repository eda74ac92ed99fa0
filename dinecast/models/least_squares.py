"""Ordinary least squares for any number of groups at once, exact even with collinear features.

MLlib fits one model per job and falls back to an approximate solver on singular data, which rare cuisine
flags often cause. Here each task reduces its rows of a group to the R factor of their QR factorisation,
which has no more rows than columns but the same least-squares solution (Demmel et al., 2012). R factors
can be stacked and factorised again, so one pass supports any union of groups and any subset of features.
"""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id
from pyspark.sql.types import ArrayType

from dinecast import schemas
from dinecast.operators.joins import join_lookup

# Pickle this module's functions by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A group's R factors are first merged in this many buckets, so that no single task receives one from every task.
_MERGE_BUCKETS = 256

# Variation below this fraction of a column's norm is treated as floating-point noise.
_TOLERANCE = 1e-10


def compute_qr_factors(
    df: DataFrame, features: Sequence[str], target: str, by: Sequence[str]
) -> DataFrame:
    """Compute an R factor per partition and `by` group for `solve_from_qr_factors`. Values must not be null."""
    by, columns = list(by), ["_intercept", *features, target]
    numeric_df = df.selectExpr(
        *by,
        "1.0d AS _intercept",
        *[f"double(`{name}`) AS `{name}`" for name in columns[1:]],
    )

    def factorize_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending_factor = None
        for batch in batches:
            groups = pd.concat([pending_factor, batch]).groupby(by, sort=False)
            *completed_factors, pending_factor = (
                _compute_r_factor(group, columns) for _, group in groups
            )
            yield from completed_factors
        if pending_factor is not None:
            yield pending_factor

    factors_df = numeric_df.sortWithinPartitions(*by).mapInPandas(
        factorize_partition, numeric_df.schema
    )
    return factors_df.withColumn("_lane", spark_partition_id() % _MERGE_BUCKETS)


def solve_from_qr_factors(
    factors_df: DataFrame, features: Sequence[str], target: str, by: Sequence[str]
) -> DataFrame:
    """Return one model per `by` group: `train_rows`, `train_rmse`, `intercept` and `coefficients` in feature order.

    Constant features get a coefficient of 0. If the solution is not unique, the one whose standardised
    coefficients have the minimum norm is returned.
    """
    by, columns = list(by), ["_intercept", *features, target]
    selected_df = factors_df.select(*by, "_lane", *columns)
    model_schema = schemas.columns(
        selected_df.select(*by).schema,
        train_rows=schemas.LONG,
        train_rmse=schemas.DOUBLE,
        intercept=schemas.DOUBLE,
        coefficients=ArrayType(schemas.DOUBLE),
    )

    def merge_bucket(group: pd.DataFrame) -> pd.DataFrame:
        return _compute_r_factor(group, columns)

    def solve_group(group: pd.DataFrame) -> pd.DataFrame:
        model = _solve_r_factor(_compute_r_factor(group, columns)[columns].to_numpy())
        return pd.DataFrame([{**group[by].iloc[0].to_dict(), **model}])

    merged_df = selected_df.groupBy(*by, "_lane").applyInPandas(
        merge_bucket, selected_df.schema
    )
    return merged_df.groupBy(*by).applyInPandas(solve_group, model_schema)


def fit_least_squares(
    df: DataFrame, features: Sequence[str], target: str, by: Sequence[str]
) -> DataFrame:
    """Fit one least-squares model per `by` group."""
    return solve_from_qr_factors(
        compute_qr_factors(df, features, target, by), features, target, by
    )


def predict_by_group(
    df: DataFrame, models_df: DataFrame, features: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Add `predicted` using the fitted model for each row's group. Rows without a model are dropped."""
    terms = [f"coefficients[{index}] * `{name}`" for index, name in enumerate(features)]
    joined_df = join_lookup(
        df, models_df.select(*by, "intercept", "coefficients"), by, spread=df.columns
    )
    return joined_df.select(
        *df.columns, expr(" + ".join(["intercept", *terms])).alias("predicted")
    )


def _compute_r_factor(group: pd.DataFrame, columns: list[str]) -> pd.DataFrame:
    r_factor = pd.DataFrame(
        np.linalg.qr(group[columns].to_numpy(), mode="r"), columns=columns
    )
    group_keys = group.drop(columns=columns).head(len(r_factor)).reset_index(drop=True)
    return pd.concat([group_keys, r_factor], axis=1)


def _solve_r_factor(r_factor: np.ndarray) -> dict[str, object]:
    """Solve least squares from an R factor whose first column is the intercept.

    The first row gives the row count and column means; the remaining rows represent the centred data.
    """
    sqrt_count = r_factor[0, 0]
    values = r_factor[:, 1:]
    count = round(sqrt_count**2)
    means = values[0] / sqrt_count
    norms = np.linalg.norm(values[1:], axis=0)
    has_variance = norms > _TOLERANCE * np.linalg.norm(values, axis=0)
    centred = values[1:] * has_variance
    inputs = centred[:, :-1]
    target = centred[:, -1]
    active = np.flatnonzero(has_variance[:-1])

    coefficients = np.zeros(inputs.shape[1])
    coefficients[active] = (
        np.linalg.lstsq(inputs[:, active] / norms[active], target, rcond=_TOLERANCE)[0]
        / norms[active]
    )
    return {
        "train_rows": count,
        "train_rmse": np.linalg.norm(target - inputs @ coefficients) / np.sqrt(count),
        "intercept": means[-1] - means[:-1] @ coefficients,
        "coefficients": coefficients,
    }
