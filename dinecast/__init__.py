"""Restaurant demand analytics and forecasting on Apache Spark.

Demand is measured as the number of reviews that a restaurant receives. The library cleans business,
review and weather records, derives daily and weekly features from them, and fits and compares
models of weekly demand.
"""

from dinecast.config import BoostingSettings, ForestSettings, Study
from dinecast.session import build_session

__all__ = ["BoostingSettings", "ForestSettings", "Study", "build_session"]
