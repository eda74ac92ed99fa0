"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from dinecast.operators.joins import join_lookup
from dinecast.workspace import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`one`, `other`) with a representative node as its `component`.

    Each iteration merges every node into the lowest-hash node reachable within one batch of edges.
    This shrinks the graph by at least a constant factor, so even a long chain takes a logarithmic
    number of iterations, and far fewer if adjacent nodes sort near each other. Each iteration is
    materialized, so losing an executor requires recomputing at most that iteration.
    """
    edges_df = _materialize_sorted_edges(edges_df)
    mappings: list[DataFrame] = []
    while not mappings or not edges_df.isEmpty():
        mappings.append(
            materialize(_choose_merge_targets(edges_df, seed=len(mappings)))
        )
        contracted_df = _relabel_nodes(
            _relabel_nodes(edges_df, "one", mappings[-1]), "other", mappings[-1]
        )
        edges_df = _materialize_sorted_edges(
            contracted_df.where(col("one") != col("other"))
        )
    components_df = mappings.pop()
    while mappings:
        components_df = materialize(
            _relabel_nodes(mappings.pop(), "component", components_df)
        )
    return components_df


def _materialize_sorted_edges(edges_df: DataFrame) -> DataFrame:
    canonical_df = edges_df.select(
        least("one", "other").alias("one"), greatest("one", "other").alias("other")
    )
    return materialize(canonical_df.distinct().orderBy("one", "other"))


def _choose_merge_targets(edges_df: DataFrame, seed: int) -> DataFrame:
    def find_local_components(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hash_order = np.argsort(np.concatenate([batch.one_hash, batch.other_hash]))
            nodes = pd.Index(
                np.concatenate([batch.one, batch.other])[hash_order]
            ).unique()
            src = nodes.get_indexer(batch.one)
            dst = nodes.get_indexer(batch.other)
            parent = np.arange(len(nodes))
            while (parent[src] != parent[dst]).any():
                np.minimum.at(
                    parent,
                    np.maximum(parent[src], parent[dst]),
                    np.minimum(parent[src], parent[dst]),
                )
                while (parent != parent[parent]).any():
                    parent = parent[parent]
            yield pd.DataFrame({"one": nodes, "other": nodes[parent]})

    hashes = {
        f"{endpoint}_hash": xxhash64(lit(seed), endpoint)
        for endpoint in ("one", "other")
    }
    candidates_df = edges_df.withColumns(hashes).mapInPandas(
        find_local_components, edges_df.schema
    )
    return (
        candidates_df.groupBy("one")
        .agg(min_by("other", hashes["other_hash"]))
        .toDF("node", "component")
    )


def _relabel_nodes(df: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
    """Replace each node in `column` with its merge target, if it has one."""
    targets_df = mapping_df.select(
        col("node").alias(column), col("component").alias("_target")
    )
    joined_df = join_lookup(df, targets_df, [column], "left", spread=df.columns)
    return joined_df.withColumn(column, coalesce("_target", column)).select(*df.columns)
