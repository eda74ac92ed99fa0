"""Compute exact Shapley values per feature group for a saved tree model's predictions (Lundberg et al., 2020).

The value of a coalition of groups is the expected prediction when splits on their features follow the row, and all
other splits weight both branches by their share of training rows. For a single leaf this is a product with one factor
per group, whose Shapley values are integrals of polynomials. The cost per row is thus linear in the number of leaves.
"""

import sys
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, lit

from dinecast import schemas
from dinecast.models.regressors import predict
from dinecast.operators.vectors import sum_arrays
from dinecast.plans.panel import FEATURE_GROUPS
from dinecast.schemas import BUSINESS_WEEK_KEY
from dinecast.sources import files

# Pickle this module's task functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _Branch(NamedTuple):
    """A tree edge from node index `parent` to node index `child`, with its split condition."""

    parent: int
    child: int
    feature: str
    threshold: float
    goes_left: bool

    def takes(self, batch: pd.DataFrame) -> np.ndarray:
        return (batch[self.feature].to_numpy(float) <= self.threshold) == self.goes_left


class _Leaf(NamedTuple):
    value: float
    path: tuple[_Branch, ...]


def explain(
    model_path: str,
    train_df: DataFrame,
    df: DataFrame,
    groups: Mapping[str, Sequence[str]] = FEATURE_GROUPS,
) -> DataFrame:
    """Decompose each row's `predicted` into `baseline` (mean training prediction) plus one column per feature group."""
    model = PipelineModel.load(model_path)
    feature_cols = model.stages[0].getInputCols()
    leaves, num_nodes = _read_leaves(
        df.sparkSession, model_path, feature_cols, model.stages[1].treeWeights
    )
    node_counts = sum_arrays(
        train_df.select(*feature_cols),
        lambda batch: _count_rows_per_node(leaves, num_nodes, batch),
        (num_nodes,),
    )
    baseline = predict(model, train_df).agg(avg("predicted")).first()[0]
    scored_df = predict(model, df).withColumn("baseline", lit(baseline))
    passthrough_cols = [*BUSINESS_WEEK_KEY, "actual", "predicted", "baseline"]

    def explain_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[passthrough_cols].assign(
                **_compute_shapley_values(leaves, node_counts, groups, batch)
            )

    schema = schemas.columns(
        scored_df.select(*passthrough_cols).schema,
        **dict.fromkeys(groups, schemas.DOUBLE),
    )
    return scored_df.mapInPandas(explain_rows, schema)


def _read_leaves(
    spark: SparkSession,
    model_path: str,
    feature_cols: Sequence[str],
    tree_weights: Sequence[float],
) -> tuple[list[_Leaf], int]:
    """Return the leaves of all trees, with values scaled by tree weight, and the total number of nodes."""
    nodes_df = spark.read.parquet(
        *files.glob(spark, f"{model_path}/stages/1_*/data")
    ).select("treeID", "nodeData.*")
    nodes = {
        (node.treeID, node.id): (node_index, node)
        for node_index, node in enumerate(nodes_df.collect())
    }

    def iter_leaves(
        tree_id: int, node_id: int, path: tuple[_Branch, ...]
    ) -> Iterator[_Leaf]:
        node_index, node = nodes[tree_id, node_id]
        if node.leftChild < 0:
            yield _Leaf(tree_weights[tree_id] * node.prediction, path)
            return
        split = (
            feature_cols[node.split.featureIndex],
            node.split.leftCategoriesOrThreshold[0],
        )
        for child_id, goes_left in ((node.leftChild, True), (node.rightChild, False)):
            yield from iter_leaves(
                tree_id,
                child_id,
                (
                    *path,
                    _Branch(node_index, nodes[tree_id, child_id][0], *split, goes_left),
                ),
            )

    return [
        leaf
        for tree_id in range(len(tree_weights))
        for leaf in iter_leaves(tree_id, 0, ())
    ], len(nodes)


def _count_rows_per_node(
    leaves: Sequence[_Leaf], num_nodes: int, batch: pd.DataFrame
) -> np.ndarray:
    node_counts = np.zeros(num_nodes)
    for path in filter(None, [leaf.path for leaf in leaves]):
        path_nodes = [path[0].parent, *[branch.child for branch in path]]
        node_counts[path_nodes] += np.logical_and.reduce(
            [branch.takes(batch) for branch in path]
        ).sum()
    return node_counts


def _compute_shapley_values(
    leaves: Sequence[_Leaf],
    node_counts: np.ndarray,
    groups: Mapping[str, Sequence[str]],
    batch: pd.DataFrame,
) -> dict[str, np.ndarray]:
    """Compute each feature group's Shapley values using Gauss-Legendre quadrature.

    Integrates the group's marginal contribution over the probability, from 0 to 1, that each other group is present.
    """
    feature_to_group = {
        feature: group for group, features in groups.items() for feature in features
    }
    points, weights = np.polynomial.legendre.leggauss((len(groups) + 1) // 2)
    probabilities = (points[:, None] + 1) / 2
    shapley_values = {group: np.zeros(len(batch)) for group in groups}
    for leaf in leaves:
        present_factors, absent_factors = {}, {}
        for branch in leaf.path:
            group = feature_to_group[branch.feature]
            present_factors[group] = present_factors.get(group, 1.0) * branch.takes(
                batch
            )
            absent_factors[group] = (
                absent_factors.get(group, 1.0)
                * node_counts[branch.child]
                / max(node_counts[branch.parent], 1)
            )
        for group in present_factors:
            contribution = (
                leaf.value
                * (present_factors[group] - absent_factors[group])
                * weights[:, None]
                / 2
            )
            for other in (other for other in present_factors if other != group):
                contribution = contribution * (
                    probabilities * present_factors[other]
                    + (1 - probabilities) * absent_factors[other]
                )
            shapley_values[group] += contribution.sum(axis=0)
    return shapley_values
