"""Tests comparing the approximate queries with exact counts."""

import pytest

from dinecast.queries import estimates
from tests.support import assert_rows_equal, run_duckdb_query


@pytest.fixture(params=["odd_data_dir", "large_data_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def dated(folder):
    reviews_pdf = (
        run_duckdb_query("dated_reviews", folder).to_pandas().dropna(subset="day")
    )
    return reviews_pdf.assign(year=[day.year for day in reviews_pdf.day]).replace(
        {"": None}
    )


def test_distinct_counts_are_within_three_percent(spark, folder, dated):
    reviews_by_period = {
        "all": dated,
        **{f"{year:04d}": pdf for year, pdf in dated.groupby("year")},
    }
    result = estimates.approx_distinct_audit(spark, folder).collect()
    assert {row.period: row.row_count for row in result} == {
        period: len(pdf) for period, pdf in reviews_by_period.items()
    }
    for row in result:
        exact_counts = reviews_by_period[row.period][
            ["review_id", "business_id", "user_id"]
        ].nunique()
        assert list(row[2:]) == pytest.approx(list(exact_counts), rel=0.03, abs=2)


def test_quantiles_are_within_rank_error_bound(spark, folder):
    weekly_pdf = run_duckdb_query("weekly_demand_lag", folder).to_pandas()
    result = estimates.approx_demand_quantiles(spark, folder).collect()
    assert len(result) == 5 * weekly_pdf.year.nunique()
    for year, percentile, week_count, value in result:
        counts = weekly_pdf.weekly_review_count[weekly_pdf.year == year]
        rank = week_count * percentile / 100
        tolerance = 1e-4 * week_count + 1
        assert week_count == len(counts) and value in set(counts)
        assert (
            sum(counts < value) + 1 - tolerance
            <= rank
            <= sum(counts <= value) + tolerance
        )


def test_busiest_businesses_include_heavy_hitters_and_exclude_low_counts(
    spark, folder, dated
):
    result_pdf = estimates.approx_busiest_businesses(spark, folder).toPandas()
    for year, year_pdf in dated.dropna(subset="business_id").groupby("year"):
        exact_counts, reported_pdf = year_pdf.business_id.value_counts(), result_pdf[
            result_pdf.year == year
        ].set_index("business_id")
        required_ids, allowed_ids = (
            set(exact_counts.index[exact_counts >= min_share * len(year_pdf)])
            for min_share in (0.001, 0.0005)
        )
        assert required_ids <= set(reported_pdf.index) <= allowed_ids
        assert set(reported_pdf.year_rows) == {len(year_pdf)}
        assert (reported_pdf.estimated_rows - exact_counts).abs().max() <= 0.0005 * len(
            year_pdf
        )


def test_approximate_queries_handle_empty_input(spark, empty_data_dir):
    assert_rows_equal(
        estimates.approx_distinct_audit(spark, empty_data_dir), [("all", 0, 0, 0, 0)]
    )
    assert estimates.approx_demand_quantiles(spark, empty_data_dir).isEmpty()
    assert estimates.approx_busiest_businesses(spark, empty_data_dir).isEmpty()
