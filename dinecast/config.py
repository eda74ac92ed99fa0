"""Configuration for a demand study."""

from dataclasses import dataclass


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters for a random forest that uses bootstrap samples and considers all features at each split."""

    trees: int = 100
    max_depth: int = 5
    min_leaf_rows: int = 50
    max_bins: int = 256
    seed: int = 42


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for gradient-boosted trees with squared-error loss.

    Each tree corrects a `learning_rate` fraction of the residual. MLlib gives the first tree full weight,
    so `min_leaf_rows` prevents it from overfitting to individual outliers.
    """

    trees: int = 100
    max_depth: int = 3
    min_leaf_rows: int = 20
    learning_rate: float = 0.05
    row_share: float = 0.8
    feature_share: float = 0.8
    max_bins: int = 256
    seed: int = 42


@dataclass(frozen=True)
class Study:
    """Restaurant filters, year range and model settings for a study.

    `first_year` and `last_year` are inclusive calendar years. `test_year` is an ISO year:
    models are trained on earlier weeks and evaluated on the weeks of that year.
    """

    city: str = "Philadelphia"
    state: str = "PA"
    category: str = "Restaurants"
    first_year: int = 2013
    last_year: int = 2019
    min_reviews: int = 10
    test_year: int = 2019
    forest: ForestSettings = ForestSettings()
    boosted: BoostingSettings = BoostingSettings()

    def __post_init__(self) -> None:
        if not 1 <= self.first_year <= self.last_year <= 9999:
            raise ValueError(
                f"{self.first_year} to {self.last_year} is not a range of years"
            )
        if self.min_reviews < 1:
            raise ValueError("min_reviews must be at least 1")


DEFAULT_STUDY = Study()
