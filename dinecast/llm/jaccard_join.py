"""Exact Jaccard similarity self-join on the word shingles of documents, using set-relation skipping.

1. Compute the document frequency of every shingle and sort each set rarest first. Prune sets with too many unique
   shingles to reach the threshold. Deduplicate identical sets, as well as linked sets that differ only in their
   unique shingles, such as pages generated from the same template.
2. Cluster highly similar sets into families of bounded size, each delta-encoded against a pivot.
3. Probe a prefix index, with skipping, to generate candidate family pairs.
4. Verify the candidates, deriving each member's overlaps from its pivot's. Matches are immediately reduced to link
   counts and a spanning forest, so a near-duplicate group never expands to one row per pair.
   When only group membership is needed, skip pairs of families already known to be connected.

Shingles are compared by 64-bit hashes and sets by 128-bit hashes. See `set_families` for the two skipping strategies.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    arrays_overlap,
    arrays_zip,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)

from dinecast.llm.arrays import distinct, lengths_to_offsets, run_offsets
from dinecast.llm.census import TextBlocks, DuplicateCounts
from dinecast.llm.frames import (
    DOCUMENT_KEY_TYPE,
    document_key,
    doc_id_from_key,
    unique_column_name,
    store,
    store_with_cleanup,
    join_document_results,
)
from dinecast.llm.ranking import row_hash
from dinecast.llm.set_families import (
    Family,
    cluster_into_families,
    find_bipartite_components,
    build_prefix_entries,
    probe_posting_lists,
)
from dinecast.llm.texts import TextBatch, as_bytes, iter_text_batches
from dinecast.operators.components import connected_components
from dinecast.operators.joins import join_lookup
from dinecast.session import shuffle_partitions

# Approximate size limits per family, per salt bucket of a posting list, and per UDF call.
_FAMILY_SETS = 1024
_MAX_FAMILY_TOKENS = 1 << 19
_LANE_ENTRIES = 256
_TOKENS_PER_PARTITION = 1 << 20

_MIN_TASK_TOKENS = 1 << 12

_MEMBER_COLUMNS = ("sets", "sizes", "copies")
_FAMILY_COLUMNS = Family._fields
_ENTRY_COLUMNS = ("token", "size", "reach")
_FOREST_SCHEMA = "one long, other long, links long"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity settings. Two documents are linked if their shingle sets' Jaccard similarity is at least `percent`.

    Text is split on ASCII whitespace and ASCII-lowercased. A shingle is `shingle_words` consecutive words. A shorter
    text produces a single shingle of all its words. A text with no words has no shingles and is never linked.
    """

    percent: int = 75
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "The similarity must be from 1 to 100 percent, and a shingle needs at least one word"
            )


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add `n_shingles`, `component_id` (the smallest id in the document's connected component) and `n_links`.

    `n_links` counts the other rows linked to this one, including exact copies and duplicate rows. Null text is treated
    as empty. Null ids sort last, so `component_id` is null only if every id in the group is null.
    Sharing an id does not by itself link two rows. Existing output columns are overwritten.
    """

    def build_result_columns(result: Column) -> dict[str, Column]:
        return {
            "n_shingles": result["size"],
            "component_id": doc_id_from_key(result["leader"]),
            "n_links": result["links"],
        }

    groups = store_with_cleanup(
        docs.sparkSession,
        partial(_assign_groups, docs, similarity, _build_forest_with_link_counts),
    )
    return join_document_results(docs, groups, build_result_columns)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each `find_near_duplicate_groups` group, unchanged. Break ties by hash."""
    key_col = unique_column_name(docs, "_document")
    row_number_col = unique_column_name(docs, "_number")
    groups = store_with_cleanup(
        docs.sparkSession,
        lambda: _assign_groups(docs, similarity, _build_connectivity_forest).drop(
            "links"
        ),
    )
    duplicate_keys = groups.where(col("document") != col("leader")).select(
        col("document").alias(key_col)
    )
    leaders = docs.withColumn(key_col, document_key()).join(
        duplicate_keys, key_col, "left_anti"
    )
    ranked = leaders.withColumn(
        row_number_col,
        row_number().over(Window.partitionBy(key_col).orderBy(row_hash(leaders, 0))),
    )
    return ranked.where(col(row_number_col) == 1).drop(key_col, row_number_col)


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return all similar pairs of distinct sets as `doc_id`, `other_id` (each set's smallest id, sorted) and `jaccard`.

    Output size can be quadratic. Use `drop_near_duplicates` or `find_near_duplicate_groups` to remove or count matches.
    """
    sets = _deduplicate_sets(_build_ordered_sets(docs, similarity, merge_twins=False))
    schema = "one long, other long, jaccard double"
    pairs = _build_family_pairs(sets, similarity.percent).mapInArrow(
        partial(_emit_all_links, similarity.percent), schema
    )
    for side in ("one", "other"):
        first_docs = sets.select(
            col("set").alias(side), col("first").alias(f"{side}_first")
        )
        pairs = join_lookup(store(pairs), first_docs, [side], spread=["one", "other"])
    doc_ids = [
        doc_id_from_key(select_fn("one_first", "other_first"))
        for select_fn in (least, greatest)
    ]
    return pairs.select(*doc_ids, "jaccard").toDF("doc_id", "other_id", "jaccard")


def _assign_groups(
    docs: DataFrame,
    similarity: SimilarityConfig,
    forest_of: Callable[[DataFrame, int], DataFrame],
) -> DataFrame:
    """Return one row per `document` with its set `size`, group `leader` (smallest document key) and `links` count."""
    members = _build_ordered_sets(docs, similarity, merge_twins=True)
    sets = _deduplicate_sets(members)
    forest = store(forest_of(sets, similarity.percent))
    components = connected_components(forest.select("one", "other")).toDF(
        "set", "component"
    )
    link_counts = forest.groupBy(col("one").alias("set")).agg(
        F.sum("links").alias("links")
    )
    linked_sets = sets.join(components, "set", "left").join(link_counts, "set", "left")
    component = coalesce("component", "set")
    link_counts = coalesce("links", lit(0)) + col("copies") - 1
    linked_sets = store(
        linked_sets.select(
            "fingerprint",
            "first",
            component.alias("component"),
            link_counts.alias("links"),
        )
    )
    leaders = linked_sets.groupBy("component").agg(F.min("first").alias("leader"))
    sets_with_leader = join_lookup(
        linked_sets, leaders, ["component"], spread=["fingerprint"]
    )
    assignments = join_lookup(
        members.drop("shared"),
        sets_with_leader,
        ["fingerprint"],
        "left",
        spread=["document"],
    )
    singleton_defaults = {
        "leader": coalesce("leader", "document"),
        "links": coalesce("links", lit(0)),
    }
    return (
        assignments.withColumns(singleton_defaults)
        .select("document", "size", *singleton_defaults)
        .dropDuplicates(["document"])
    )


def _build_ordered_sets(
    docs: DataFrame, similarity: SimilarityConfig, merge_twins: bool
) -> DataFrame:
    """Return each row's `document`, `size`, `fingerprint` and `shared` shingles (rarest first, null if pruned).

    Linked sets with the same size and shared shingles have identical links. `merge_twins` gives them one fingerprint.
    """
    blocks = TextBlocks(
        docs.select(
            document_key().alias("document"), as_bytes(col("text")).alias("text")
        )
    )

    def extract_shingles(rows: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        hashes = np.concatenate(_build_shingle_sets(rows, similarity.shingle_words))
        yield hashes, np.zeros(len(hashes), np.uint32)

    schema = f"document {DOCUMENT_KEY_TYPE}, size long, fingerprint binary, shared array<long>"
    return store(
        blocks.apply(
            partial(_order_block_shingles, similarity, merge_twins),
            schema,
            blocks.census(extract_shingles, 6),
        )
    )


def _deduplicate_sets(members: DataFrame) -> DataFrame:
    """Deduplicate unpruned sets by fingerprint, adding a `set` id, a `copies` count and the `first` document key."""
    set_aggs = [first(name).alias(name) for name in ("size", "shared")]
    by_fingerprint = members.where(col("shared").isNotNull()).groupBy("fingerprint")
    sets = by_fingerprint.agg(
        count("*").alias("copies"), F.min("document").alias("first"), *set_aggs
    )
    return store(sets.withColumn("set", monotonically_increasing_id()))


def _build_forest_with_link_counts(sets: DataFrame, percent: int) -> DataFrame:
    """Build edges spanning each group of sets. Summing `links` by `one` gives that set's total link count."""
    return _build_family_pairs(sets, percent).mapInArrow(
        partial(_emit_forest_edges, percent), _FOREST_SCHEMA
    )


def _build_connectivity_forest(sets: DataFrame, percent: int) -> DataFrame:
    """Build edges spanning the same groups as `_build_forest_with_link_counts`, skipping redundant comparisons.

    A core is an internally connected family. Each core is first compared with its hub, the largest core among its
    candidates. Cores linked to the same hub are already in one group, so they are not compared with each other.
    Sets outside the cores form separate families, which are compared with all of their candidates.
    """
    tasks, num_partitions = _plan_tasks_and_partitions(sets)
    cores = _build_families(sets, percent, num_partitions, only_cores=True)
    core_members = cores.select(explode("sets").alias("set"), "family")
    non_core_ids = store(sets.select("set").join(core_members, "set", "left_anti"))
    non_core_families = _build_families(
        sets.join(non_core_ids, "set", "left_semi"), percent, num_partitions
    )
    families = cores.union(non_core_families)
    candidates = store(_find_candidate_pairs(families, num_partitions))

    hub_pairs = _described(_select_hub_pairs(candidates, cores), cores, tasks)
    hubs = store(
        hub_pairs.mapInArrow(
            partial(_emit_linked_families, percent), "family long, hub long"
        )
    )
    connected_ids = [
        array_compact(array(f"{side}_id", f"{side}_hub")) for side in ("one", "other")
    ]
    unresolved_pairs = (
        _join_both_endpoints(candidates, hubs, "left")
        .where(~arrays_overlap(*connected_ids))
        .select(*candidates.columns)
    )
    pairs = _described(
        unresolved_pairs.union(_build_self_pairs(non_core_families)), families, tasks
    )
    known_edges = (
        core_members.where(col("set") != col("family"))
        .union(hubs)
        .withColumn("links", lit(0))
    )
    return pairs.mapInArrow(partial(_emit_forest_edges, percent), _FOREST_SCHEMA).union(
        known_edges
    )


def _select_hub_pairs(candidates: DataFrame, cores: DataFrame) -> DataFrame:
    """Pair each core with its largest candidate core, if larger than itself. Break ties by id."""
    ranks = cores.select(
        "family", struct(size("sets").alias("members"), "family").alias("rank")
    )
    by_smaller_core = _join_both_endpoints(candidates, store(ranks)).groupBy(
        least("one_rank", "other_rank")["family"]
    )
    return by_smaller_core.agg(
        F.max(greatest("one_rank", "other_rank"))["family"]
    ).toDF(*candidates.columns)


def _build_family_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """Return the candidate family pairs (`one`, `other`) whose members may be linked, including self-pairs."""
    tasks, num_partitions = _plan_tasks_and_partitions(sets)
    families = _build_families(sets, percent, num_partitions)
    return _described(
        _find_candidate_pairs(families, num_partitions).union(
            _build_self_pairs(families)
        ),
        families,
        tasks,
    )


def _plan_tasks_and_partitions(sets: DataFrame) -> tuple[int, Column]:
    total_tokens = sets.agg(F.sum("size")).first()[0] or 0
    tasks = min(
        shuffle_partitions(sets.sparkSession), total_tokens // _MIN_TASK_TOKENS + 1
    )
    return tasks, lit(max(tasks, math.ceil(total_tokens / _TOKENS_PER_PARTITION)))


def _build_self_pairs(families: DataFrame) -> DataFrame:
    return families.where(size("sets") > 1).select("family", "family")


def _described(pairs: DataFrame, families: DataFrame, tasks: int) -> DataFrame:
    """Resolve each (`one_id`, `other_id`) pair to the full family structs `one` and `other`."""
    family_structs = families.select(
        "family", struct(*_MEMBER_COLUMNS, *_FAMILY_COLUMNS).alias("whole")
    )
    enriched_pairs = _join_both_endpoints(
        store(pairs.repartition(tasks, *pairs.columns)), family_structs
    )
    return enriched_pairs.select("one_whole", "other_whole").toDF("one", "other")


def _join_both_endpoints(
    pairs: DataFrame, family_lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join a (`family`, value) lookup on `one_id` and `other_id`, adding the value column under each side's prefix."""
    joined = pairs
    for side in ("one", "other"):
        lookup = family_lookup.toDF(f"{side}_id", f"{side}_{family_lookup.columns[1]}")
        joined = join_lookup(
            joined, lookup, [f"{side}_id"], how, spread=pairs.columns, typical=pairs
        )
    return joined


def _build_families(
    sets: DataFrame, percent: int, num_partitions: Column, only_cores: bool = False
) -> DataFrame:
    # Use the maximum hash of the most frequent shingles as a blocking key, since highly similar sets usually share it.
    suffix_length = ceil(col("size") * percent / 100).cast("int")
    blocking_key = array_max(F.slice("shared", -suffix_length, suffix_length)).alias(
        "kin"
    )
    keyed = sets.select("set", "size", "copies", "shared", blocking_key)
    salted = _with_salt(
        keyed,
        "kin",
        "set",
        greatest(col("size") / _MAX_FAMILY_TOKENS, lit(1 / _FAMILY_SETS)),
    )
    partitioned = salted.withColumn("kin", xxhash64("kin", "lane")).withColumn(
        "part", pmod("kin", num_partitions)
    )
    schema = ", ".join(
        f"{name} array<long>"
        for name in (*_MEMBER_COLUMNS, *_FAMILY_COLUMNS, *_ENTRY_COLUMNS)
    )
    families = partitioned.groupBy("part").applyInArrow(
        lambda rows: _describe_families(percent, only_cores, rows), schema
    )
    return store(families.withColumn("family", array_min("sets")))


def _find_candidate_pairs(families: DataFrame, num_partitions: Column) -> DataFrame:
    """Probe the prefix index for candidates. Long posting lists are salted, and each bucket pair is probed separately."""
    entries = families.select("family", inline(arrays_zip(*_ENTRY_COLUMNS)))
    salted = _with_salt(entries, "token", "family", lit(1 / _LANE_ENTRIES))
    replicated = salted.withColumn(
        "partner", explode(sequence(lit(0), col("lanes") - 1))
    )
    list_id = xxhash64(
        "token", least("lane", "partner"), greatest("lane", "partner")
    ).alias("list")
    partitioned = replicated.select(list_id, "family", "size", "reach").withColumn(
        "part", pmod("list", num_partitions)
    )
    return (
        partitioned.groupBy("part")
        .applyInArrow(_probe_prefix_index, "one_id long, other_id long")
        .distinct()
    )


def _with_salt(rows: DataFrame, key: str, id_col: str, weight: Column) -> DataFrame:
    """Salt skewed keys, adding a bucket count (`lanes`) and salt (`lane`) for a total `weight` of about 1 per bucket."""
    skewed_keys = store(
        rows.groupBy(key)
        .agg(ceil(F.sum(weight)).alias("lanes"))
        .where(col("lanes") > 1)
    )
    with_bucket_counts = join_lookup(
        rows, skewed_keys, [key], "left", spread=[id_col]
    ).fillna(1, "lanes")
    return with_bucket_counts.withColumn("lane", pmod(xxhash64(id_col), "lanes"))


def _build_shingle_sets(rows: pa.Table, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    sets = []
    for texts in iter_text_batches(rows["text"]):
        words = TextBatch([text.lower() for text in texts.values]).words()
        text_indices, _, hashes = words.windows(shingle_words)
        shingles_by_text = np.split(
            hashes, np.searchsorted(text_indices, np.arange(1, len(texts)))
        )
        for shingles, start, end in zip(
            shingles_by_text, words.offsets, words.offsets[1:]
        ):
            if 0 < end - start < shingle_words:
                shingles = np.array(
                    [xxhash.xxh3_64_intdigest(words.hashes[start:end])], np.uint64
                )
            sets.append(distinct(shingles))
    return sets


def _order_block_shingles(
    similarity: SimilarityConfig,
    merge_twins: bool,
    rows: pa.Table,
    repeats: DuplicateCounts,
) -> pa.Table:
    sets = _build_shingle_sets(rows, similarity.shingle_words)
    sizes = [len(shingles) for shingles in sets]
    fingerprints, shared = [], []
    for shingles, doc_freqs in zip(
        sets,
        np.split(
            repeats.look_up(np.concatenate(sets))[0], lengths_to_offsets(sizes)[1:-1]
        ),
    ):
        common = shingles[doc_freqs > 1]
        doc_freqs = doc_freqs[doc_freqs > 1]
        is_candidate = len(common) > 0 and 100 * len(
            common
        ) >= similarity.percent * len(shingles)
        can_merge = merge_twins and 100 * len(common) >= similarity.percent * (
            2 * len(shingles) - len(common)
        )
        fingerprints.append(
            xxhash.xxh3_128_digest(
                common if can_merge else shingles, seed=len(shingles)
            )
        )
        shared.append(
            common[np.argsort(doc_freqs, kind="stable")].view(np.int64)
            if is_candidate
            else None
        )
    columns = {
        "size": sizes,
        "fingerprint": fingerprints,
        "shared": _to_list_array(shared),
    }
    return pa.table({"document": rows["document"], **columns})


def _describe_families(percent: int, only_cores: bool, rows: pa.Table) -> pa.Table:
    rows = rows.sort_by([("kin", "ascending"), ("set", "ascending")])
    sets = [shingles.values.to_numpy() for shingles in rows["shared"]]
    ids, sizes, copies = (rows[name].to_numpy() for name in ("set", "size", "copies"))
    offsets = run_offsets(rows["kin"].to_numpy())
    family_records = []
    for start, end in zip(offsets, offsets[1:]):
        for members, family in cluster_into_families(sets[start:end]):
            row_indices = members + start
            if only_cores and len(row_indices) > 1:
                core = _find_largest_component(percent, family, sizes[row_indices])
                row_indices, family = row_indices[core], family.only(core)
            entries = build_prefix_entries(
                [sets[row] for row in row_indices], sizes[row_indices], percent
            )
            family_records.append(
                (
                    ids[row_indices],
                    sizes[row_indices],
                    copies[row_indices],
                    *family,
                    *entries,
                )
            )
    return pa.table(
        [_to_list_array(column) for column in zip(*family_records)],
        [*_MEMBER_COLUMNS, *_FAMILY_COLUMNS, *_ENTRY_COLUMNS],
    )


def _find_largest_component(
    percent: int, family: Family, sizes: np.ndarray
) -> np.ndarray:
    """Return the member indices of the family's largest connected component."""
    is_linked = _is_similar(percent, family.overlaps(family), sizes, sizes)
    labels, _ = find_bipartite_components(is_linked | np.eye(len(sizes), dtype=bool))
    return np.flatnonzero(labels == np.bincount(labels).argmax())


def _is_similar(
    percent: int, shared: np.ndarray, sizes: np.ndarray, other_sizes: np.ndarray
) -> np.ndarray:
    return (100 + percent) * shared >= percent * np.add.outer(sizes, other_sizes)


def _probe_prefix_index(entries: pa.Table) -> pa.Table:
    list_ids = pd.factorize(entries["list"].to_numpy())[0]
    has_multiple_entries = np.bincount(list_ids)[list_ids] > 1
    ids, sizes, reaches = (
        entries[name].to_numpy()[has_multiple_entries]
        for name in ("family", "size", "reach")
    )
    families, ids = pd.factorize(ids, sort=True)
    encoded_pairs = [np.zeros(0, np.int64)]
    for probes, hits in probe_posting_lists(
        list_ids[has_multiple_entries], sizes, reaches
    ):
        left = np.minimum(families[probes], families[hits])
        right = np.maximum(families[probes], families[hits])
        encoded_pairs.append(distinct((left * len(ids) + right)[left < right]))
    left, right = np.divmod(distinct(np.concatenate(encoded_pairs)), len(ids))
    return pa.table({"one_id": ids[left], "other_id": ids[right]})


def _compare_family_pairs(
    percent: int, pairs: pa.RecordBatch
) -> Iterator[tuple[dict, dict, np.ndarray, np.ndarray]]:
    """For each pair, yield both families' arrays, the member adjacency matrix and the shared shingle counts."""
    for pair in zip(pairs["one"], pairs["other"]):
        left, right = (
            {name: values.values.to_numpy() for name, values in family.items()}
            for family in pair
        )
        shared = Family(*map(left.get, _FAMILY_COLUMNS)).overlaps(
            Family(*map(right.get, _FAMILY_COLUMNS))
        )
        is_similar = _is_similar(percent, shared, left["sizes"], right["sizes"])
        yield left, right, is_similar & np.not_equal.outer(
            left["sets"], right["sets"]
        ), shared


def _emit_forest_edges(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each family pair, emit an edge from every linked member to its component root, with its link count."""
    for pairs in batches:
        edges = []
        for left, right, is_linked, _ in _compare_family_pairs(percent, pairs):
            left_labels, right_labels = find_bipartite_components(is_linked)
            # Self-pairs already count each link in both directions.
            reverse_counts = (
                left["copies"] @ is_linked * (left["sets"][0] != right["sets"][0])
            )
            labels = np.append(left_labels, right_labels)
            link_counts = np.append(is_linked @ right["copies"], reverse_counts)
            sets = np.append(left["sets"], right["sets"])
            edges.append(
                (
                    sets[labels >= 0],
                    left["sets"][labels[labels >= 0]],
                    link_counts[labels >= 0],
                )
            )
        yield pa.record_batch(
            [np.concatenate(column) for column in zip(*edges)],
            ["one", "other", "links"],
        )


def _emit_linked_families(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit the ids of the family pairs that have at least one link."""
    for pairs in batches:
        comparisons = _compare_family_pairs(percent, pairs)
        id_pairs = [
            (left["sets"].min(), right["sets"].min())
            for left, right, is_linked, _ in comparisons
            if is_linked.any()
        ]
        if id_pairs:
            yield pa.record_batch(
                [np.array(column) for column in zip(*id_pairs)], ["family", "hub"]
            )


def _emit_all_links(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for pairs in batches:
        for left, right, is_linked, shared in _compare_family_pairs(percent, pairs):
            rows, columns = np.nonzero(
                np.triu(is_linked) if left["sets"][0] == right["sets"][0] else is_linked
            )
            jaccard = shared[rows, columns] / (
                left["sizes"][rows] + right["sizes"][columns] - shared[rows, columns]
            )
            yield pa.record_batch(
                [left["sets"][rows], right["sets"][columns], jaccard],
                ["one", "other", "jaccard"],
            )


def _to_list_array(arrays: list[np.ndarray | None]) -> pa.Array:
    return pa.array(arrays, pa.list_(pa.int64()))
