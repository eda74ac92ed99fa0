"""Spatial queries for restaurant competitors, districts and weather stations."""

from pyspark.sql import DataFrame, SparkSession

from dinecast.config import DEFAULT_STUDY, Study
from dinecast.operators.series import weekly_demand
from dinecast.plans import rivals
from dinecast.plans.records import deduplicate_businesses, deduplicate_restaurants
from dinecast.queries import inputs
from dinecast.sources.tables import read_table, read_tables
from dinecast.sources.weather_files import weather_stations
from dinecast.spatial import competition, districts
from dinecast.spatial.openings import opening_impact
from dinecast.spatial.radius import competition_within_radius
from dinecast.spatial.stations import find_nearest_stations


def neighbor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per restaurant and nearby competitor, across all cities."""
    return competition.box_neighbors(inputs.load_all_restaurants(spark, data_dir))


def competition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and mean rating of each restaurant's nearby competitors, across all cities."""
    return competition.competition_stats(inputs.load_all_restaurants(spark, data_dir))


def approx_nearby_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each restaurant's competitor count cheaply, using a bounding box with under 10% error per edge."""
    return competition.estimate_neighbor_counts(
        inputs.load_all_restaurants(spark, data_dir)
    )


def competition_within_half_mile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure competition within a half-mile radius, so results are comparable across latitudes."""
    return competition_within_radius(
        inputs.load_all_restaurants(spark, data_dir), miles=0.5
    )


def same_cuisine_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the neighbours serving each of a restaurant's cuisines and compare its rating with theirs."""
    return competition.same_cuisine_competition(
        inputs.load_all_restaurants(spark, data_dir)
    )


def nearby_weekly_demand(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compare each cohort restaurant's weekly demand with its neighbours' demand in the same and previous week."""
    restaurants, demand = inputs.cohort_demand(spark, data_dir, study)
    return competition.nearby_weekly_demand(restaurants, weekly_demand(demand))


def rival_opening_impact(
    spark: SparkSession, data_dir: str, days: int = 91
) -> DataFrame:
    """Measure established restaurants' demand change after a rival opens nearby, relative to the rest of the city."""
    restaurants = deduplicate_restaurants(read_table(spark, data_dir, "businesses"))
    return opening_impact(restaurants, inputs.load_all_demand(spark, data_dir), days)


def shared_reviewer_rivals(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY, count: int = 10
) -> DataFrame:
    """Return each cohort restaurant's top rivals by reviewer overlap, flagging those that are nearby."""
    return rivals.shared_reviewer_rivals(
        *inputs.load_cohort_tables(spark, data_dir, study), count
    )


def restaurant_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dining districts, defined as the connected components of the restaurant neighbour graph."""
    return districts.restaurant_districts(inputs.load_all_restaurants(spark, data_dir))


def nearest_weather_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each business to its nearest weather station, so small towns and misspelt cities are also covered."""
    businesses, weather_lines = read_tables(
        spark, data_dir, "businesses", "weather_lines"
    )
    return find_nearest_stations(
        deduplicate_businesses(businesses), weather_stations(weather_lines)
    )
