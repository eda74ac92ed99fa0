"""Removing boilerplate, which is any line that is spread over many distinct sites.

How often a line occurs says little, as one large site can repeat it without end. Its sites are therefore counted,
in a HyperLogLog sketch of bounded size per line that tasks merge. Only the lines whose estimate is too near to
the threshold to trust are counted again exactly.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    md5,
    octet_length,
    posexplode_outer,
    sequence,
    split,
    struct,
    transform,
    unhex,
    when,
)

from dinecast.llm.frames import (
    document_key,
    unique_column_name,
    store,
    join_document_results,
)
from dinecast.llm.texts import WHITESPACE
from dinecast.operators.joins import join_lookup

MIN_SITES = 10
_SKETCH_BITS = 10
_MARGIN_STANDARD_ERRORS = 7


def remove_boilerplate(
    docs: DataFrame,
    site: str = "source",
    min_sites: int = MIN_SITES,
    spare_reprints: bool = False,
) -> DataFrame:
    """Remove from every `text` each line that `min_sites` or more sites have. Add `n_lines` and `n_removed_lines`.

    Lines end at line feeds, and are compared without their outer white space. Blank lines always stay. The
    other lines keep their order and their bytes, and a text that loses all of them becomes empty.

    An article that enough sites reprint would so vanish from the corpus. With `spare_reprints`, a line of a text
    that would become empty goes only if `min_sites` sites have it on pages that are at least half their own, by
    bytes. The reprints then lose their footers but keep the article, for near-duplicate removal to choose one.

    A null text stays null, and like an empty one has no lines. A row with a null site is cleaned, but counts
    for no site. Repeated rows add no site, and each comes back, as do rows with a null id. Columns with a
    result's name are replaced, and an empty table stays empty.
    """
    return join_document_results(
        docs,
        _find_boilerplate_line_numbers(docs, site, min_sites, spare_reprints),
        _build_cleaned_columns,
    )


def strip_boilerplate(
    docs: DataFrame,
    site: str = "source",
    min_sites: int = MIN_SITES,
    spare_reprints: bool = False,
) -> DataFrame:
    """The rows with the texts of `remove_boilerplate` and no further column, less those that had nothing else."""
    was_cut = unique_column_name(docs, "_was_cut")
    numbers = _find_boilerplate_line_numbers(docs, site, min_sites, spare_reprints)
    cleaned = join_document_results(
        docs,
        numbers,
        lambda found: {
            "text": _build_cleaned_columns(found)["text"],
            was_cut: found.isNotNull(),
        },
    )
    return cleaned.filter(~col(was_cut) | col("text").rlike(r"\S")).drop(was_cut)


def find_widespread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Of rows with a `line` and a `site`, each line on `min_sites` or more, with `n_sites` and whether it `is_exact`.

    An estimate is trusted only if it is over seven standard errors, and over one site, from the threshold.
    """
    sited = lines.filter(col("site").isNotNull())
    margin = 1 + min_sites * _MARGIN_STANDARD_ERRORS * 1.04 / math.sqrt(2**_SKETCH_BITS)
    estimate = hll_sketch_estimate(hll_sketch_agg("site", _SKETCH_BITS))
    likely = store(
        sited.groupBy("line")
        .agg(estimate.alias("n_sites"))
        .filter(col("n_sites") >= min_sites - margin)
    )
    is_certain = col("n_sites") > min_sites + margin

    doubtful = join_lookup(
        sited,
        likely.filter(~is_certain).select("line"),
        ["line"],
        "left_semi",
        spread=lines.columns,
    )
    counted = doubtful.groupBy("line").agg(count_distinct("site").alias("n_sites"))
    confirmed = counted.filter(col("n_sites") >= min_sites).withColumn(
        "is_exact", lit(True)
    )
    return confirmed.unionByName(
        likely.filter(is_certain).withColumn("is_exact", lit(False))
    )


def _find_boilerplate_line_numbers(
    docs: DataFrame, site: str, min_sites: int, spare_reprints: bool
) -> DataFrame:
    """Each `document` that has boilerplate, with the `numbers` of those lines."""
    lines = store(_explode_lines(docs, site))
    removed = _filter_lines(lines, find_widespread_lines(lines, min_sites), "left_semi")
    if spare_reprints:
        shared = store(_with_page_fractions(removed))
        removed = _filter_lines(
            shared, _find_reprinted_lines(shared, min_sites), "left_anti"
        )
    return removed.groupBy("document").agg(collect_set("number").alias("numbers"))


def _filter_lines(lines: DataFrame, listed: DataFrame, how: str) -> DataFrame:
    return join_lookup(
        lines,
        store(listed.select("line")),
        ["line"],
        how,
        spread=["document", "number"],
    )


def _with_page_fractions(lines: DataFrame) -> DataFrame:
    """Some of the `_lines`, each with the `share` of its page that they make up together."""
    found = collect_set(struct("number", "line", "bytes")).alias("found")
    pages = lines.groupBy("document", "site", "page_bytes").agg(found)
    share = aggregate("found.bytes", lit(0), lambda so_far, size: so_far + size) / col(
        "page_bytes"
    )
    return (
        pages.withColumn("share", share)
        .select("document", "site", "share", inline("found"))
        .drop("bytes")
    )


def _find_reprinted_lines(shared: DataFrame, min_sites: int) -> DataFrame:
    """Each `line` of a wholly shared page that isn't widespread among the pages that are mostly their own."""
    at_stake = shared.filter(col("share") == 1).select("line").distinct()
    return at_stake.join(
        find_widespread_lines(shared.filter(col("share") <= 0.5), min_sites),
        "line",
        "left_anti",
    )


def _explode_lines(docs: DataFrame, site: str) -> DataFrame:
    """The `document`, `site`, `number`, `bytes` and 128-bit hash of every `line` that isn't blank.

    `page_bytes` is the sum of the document's `bytes`.
    """
    trimmed = transform(
        split("text", "\n"), lambda line: btrim(line, lit(WHITESPACE.decode()))
    )
    pages = docs.select(document_key(), col(site).cast("string"), trimmed).toDF(
        "document", "site", "lines"
    )
    sized = pages.withColumn("page_bytes", octet_length(array_join("lines", "")))
    # An inner explode would get a filter on the array's size, which splits every text again.
    lines = sized.select(
        "document",
        "site",
        "page_bytes",
        posexplode_outer("lines").alias("number", "bare"),
    )
    measures = {"bytes": octet_length("bare"), "line": unhex(md5("bare"))}
    return lines.filter(col("bare") != "").withColumns(measures).drop("bare")


def _build_cleaned_columns(found: Column) -> dict[str, Column]:
    def remaining(lines: Column) -> Column:
        numbers = array_except(sequence(lit(0), F.size(lines) - 1), found["numbers"])
        return array_join(transform(numbers, lambda number: lines[number]), "\n")

    lines = split("text", "\n")
    # As a lambda's argument, the text is split once rather than once for each line that stays.
    rest = transform(array(lines), remaining)[0]
    return {
        "text": when(found.isNull(), col("text")).otherwise(rest),
        "n_lines": when(col("text") != "", F.size(lines)).otherwise(0).cast("long"),
        "n_removed_lines": coalesce(array_size(found["numbers"]), lit(0)).cast("long"),
    }
