"""Distributed summation of small NumPy arrays over a DataFrame of any size."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_arrays(
    df: DataFrame,
    map_func: Callable[[pd.DataFrame], np.ndarray],
    shape: tuple[int, ...],
    chunk_size: int = 10_000,
) -> np.ndarray:
    """Apply `map_func` to chunks of rows and sum the resulting arrays, each of the given `shape`.

    Partial sums are reduced by index in a shuffle, so the driver collects one array regardless of the task count.
    """
    size = math.prod(shape)

    def sum_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size)
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                total += map_func(batch[start : start + chunk_size]).ravel()
        yield pd.DataFrame(
            {"position": np.flatnonzero(total), "value": total[total != 0]}
        )

    sums = (
        df.mapInPandas(sum_partition, "position long, value double")
        .groupBy("position")
        .agg(F.sum("value"))
        .toArrow()
    )
    total = np.zeros(size)
    total[sums.column(0).to_numpy()] = sums.column(1).to_numpy()
    return total.reshape(shape)
