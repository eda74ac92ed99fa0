"""Effects of rain, frost and holidays on a restaurant's daily demand, controlling for restaurant, weekday and month.

The regression has one row per restaurant-day and one fixed effect per restaurant, but neither is materialized.
Demeaning within each restaurant removes the fixed effects (Frisch and Waugh, 1933), and all other terms depend only on
the date. Each task therefore sums over its restaurants, and the data collected grows only with the date range.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, trunc, unix_date, weekday

from dinecast.config import DEFAULT_STUDY, Study
from dinecast.functions.dates import is_holiday
from dinecast.functions.weather import weather_flags
from dinecast.operators.rows import filter_year_range
from dinecast.operators.vectors import sum_arrays
from dinecast.workspace import materialize

# Pickle this module's functions by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RESULT_SCHEMA = "flag string, observations bigint, flagged_observations bigint, effect double, std_error double"
_CELLS_PER_BATCH = 1 << 20
_TOLERANCE = 1e-9


def estimate_adjusted_effects(
    demand_df: DataFrame, weather_df: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Estimate each flag's effect in reviews per restaurant-day, with standard errors clustered by date.

    A restaurant is observed on every day with weather data from its first review to its last, including days without
    reviews. The heavy rain effect is additional to the rain effect. A flag that is perfectly collinear with the other
    terms gets a null effect and standard error.
    """
    flags = {**weather_flags(), "is_holiday": is_holiday("weather_date")}
    controls = {
        "weekday": weekday("weather_date"),
        "month": unix_date(trunc("weather_date", "month")),
    }
    study_weather_df = filter_year_range(
        weather_df, "weather_date", study.first_year, study.last_year
    )
    features_df = study_weather_df.withColumns(
        {"day": unix_date("weather_date"), **flags, **controls}
    )
    calendar = (
        features_df.select("day", *flags, *controls)
        .toArrow()
        .sort_by("day")
        .to_pandas()
    )
    days = calendar.pop("day").to_numpy()
    design = pd.get_dummies(calendar, columns=list(controls)).to_numpy(float)
    list_aggs = collect_list(unix_date("date")).alias("days"), collect_list(
        "daily_review_count"
    ).alias("counts")
    series_df = materialize(
        demand_df.groupBy("business_id").agg(*list_aggs).select("days", "counts")
    )
    num_terms = design.shape[1]
    batch_size = _CELLS_PER_BATCH // (len(days) + 1) + 1

    def compute_moments(batch: pd.DataFrame) -> np.ndarray:
        is_observed, counts = _build_observation_matrices(batch, days)
        restaurants_per_day = is_observed.sum(axis=0)
        term_totals = is_observed @ design
        between_gram = term_totals.T @ (
            term_totals / is_observed.sum(axis=1, keepdims=True)
        )
        within_gram = design.T @ (design * restaurants_per_day[:, None]) - between_gram
        xty = _demean_rows(counts, is_observed).sum(axis=0) @ design
        return np.vstack(
            [
                within_gram,
                xty,
                restaurants_per_day @ design,
                np.full(num_terms, restaurants_per_day.sum()),
            ]
        )

    moments = sum_arrays(
        series_df, compute_moments, (num_terms + 3, num_terms), batch_size
    )
    gram, (xty, flagged_counts, observation_counts) = (
        moments[:num_terms],
        moments[num_terms:],
    )
    fitted = design @ _solve_normal_equations(gram, xty, flagged_counts)
    contrasts = [
        _residualize_term(gram, flagged_counts, flag_index)
        for flag_index in range(len(flags))
    ]

    def compute_scores_by_date(batch: pd.DataFrame) -> np.ndarray:
        is_observed, counts = _build_observation_matrices(batch, days)
        residuals = _demean_rows(counts - fitted, is_observed)
        return np.array(
            [
                (_demean_rows(design @ contrast, is_observed) * residuals).sum(axis=0)
                for contrast in contrasts
            ]
        )

    scores = sum_arrays(
        series_df, compute_scores_by_date, (len(flags), len(days)), batch_size
    )
    rows = []
    for index, (name, contrast) in enumerate(zip(flags, contrasts)):
        variation, estimates = contrast @ gram @ contrast, (
            contrast @ xty,
            np.linalg.norm(scores[index]),
        )
        is_identified = variation > _TOLERANCE * flagged_counts[index]
        estimates = [
            _zero_if_negligible(value / variation) if is_identified else None
            for value in estimates
        ]
        rows.append(
            (
                name,
                round(observation_counts[0]),
                round(flagged_counts[index]),
                *estimates,
            )
        )
    return demand_df.sparkSession.createDataFrame(rows, _RESULT_SCHEMA)


def _build_observation_matrices(
    batch: pd.DataFrame, days: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build the restaurant-by-day observation mask and review counts, dropping restaurants that are never observed."""
    is_observed, counts = np.zeros((2, len(batch), len(days)))
    for row, (review_days, review_counts) in enumerate(zip(batch.days, batch.counts)):
        starts = np.searchsorted(days, review_days)
        ends = np.searchsorted(days, review_days, "right")
        is_observed[row, starts.min() : ends.max()] = 1
        counts[row, starts[starts < ends]] = review_counts[starts < ends]
    return is_observed[is_observed.any(axis=1)], counts[is_observed.any(axis=1)]


def _demean_rows(values: np.ndarray, is_observed: np.ndarray) -> np.ndarray:
    means = (values * is_observed).sum(axis=1, keepdims=True) / is_observed.sum(
        axis=1, keepdims=True
    )
    return (values - means) * is_observed


def _solve_normal_equations(
    gram: np.ndarray, xty: np.ndarray, flagged_counts: np.ndarray
) -> np.ndarray:
    """Return a least-squares solution. The eigenvalue cutoff is relative to the terms' norms before centring."""
    scale = np.sqrt(np.maximum(flagged_counts, 1))
    eigenvalues, eigenvectors = np.linalg.eigh(gram / np.outer(scale, scale))
    basis = eigenvectors[:, eigenvalues > _TOLERANCE]
    return (
        basis
        @ (basis.T @ (xty / scale) / eigenvalues[eigenvalues > _TOLERANCE])
        / scale
    )


def _residualize_term(
    gram: np.ndarray, flagged_counts: np.ndarray, index: int
) -> np.ndarray:
    """Return the linear combination of terms that gives the residual of regressing term `index` on all the others."""
    others = np.arange(len(gram)) != index
    contrast = np.ones(len(gram))
    contrast[others] = -_solve_normal_equations(
        gram[np.ix_(others, others)], gram[others, index], flagged_counts[others]
    )
    return contrast


def _zero_if_negligible(value: float) -> float:
    return float(value) if abs(value) > _TOLERANCE else 0.0
