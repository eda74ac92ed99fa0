from collections import defaultdict

from pyspark.sql.functions import concat_ws, explode, lit, sequence

from dinecast.llm import queries, sql
from dinecast.llm.line_dedup import (
    remove_boilerplate,
    strip_boilerplate,
    find_widespread_lines,
)
from tests.llm.corpus import (
    assert_matches_duckdb,
    check_passthrough_and_collect,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal


def reference_line_dedup(rows, min_sites):
    sites_by_line = defaultdict(set)
    for _, text, _, site in rows:
        for line in (text or "").encode().split(b"\n"):
            sites_by_line[line.strip()] |= {site} - {None}
    for doc_id, text, _, _ in rows:
        lines = text.encode().split(b"\n") if text else []
        retained_lines = [
            line
            for line in lines
            if not line.strip() or len(sites_by_line[line.strip()]) < min_sites
        ]
        yield doc_id, text and b"\n".join(retained_lines).decode(), len(lines), len(
            lines
        ) - len(retained_lines)


def test_removes_only_lines_meeting_min_sites(spark, any_size):
    rows = [
        (i, f"Home\n{generate_text(i, 9)}\nOur own motto\n", None, "large")
        for i in range(300)
    ]
    rows += [
        (
            300 + site,
            f" Home\r\n\nJust enough\n{generate_text(site, 20)}\nHome",
            None,
            f"s{site}",
        )
        for site in range(4)
    ]
    rows += [(310 + site, "One too few\nhome", None, f"s{site}") for site in range(3)]
    rows += [
        (320, "One too few\nJust enough", None, None),
        (None, "Home", None, "s0"),
        rows[301],
    ]
    rows += [
        (330, "Home\nown line\n" * 30_000, None, "s1"),
        *[(*row, None, "s2") for row in make_edge_case_rows()],
    ]
    result = remove_boilerplate(
        with_conflicting_columns(create_documents_df(spark, rows), "n_lines"),
        min_sites=4,
    )
    assert_rows_equal(
        check_passthrough_and_collect(
            result, "doc_id", "text", "n_lines", "n_removed_lines"
        ),
        reference_line_dedup(rows, 4),
    )


def test_uses_exact_counts_near_threshold(spark):
    site_counts = spark.range(1).select(
        explode(lit([5, 600, *range(1990, 2010), 6000])).alias("line")
    )
    lines = site_counts.select(
        "line", explode(sequence(lit(1), "line")).alias("number")
    )
    result = find_widespread_lines(
        lines.select("line", concat_ws(".", "line", "number").alias("site")), 2000
    )
    assert_rows_equal(
        result.filter("is_exact").select("line", "n_sites"),
        [(n_sites, n_sites) for n_sites in range(2000, 2010)],
    )
    assert_rows_equal(result.filter("NOT is_exact").select("line"), [(6000,)])


def test_strip_boilerplate_drops_only_all_boilerplate_documents(spark):
    rows = [
        (1, "Menu\nStory", None, "a"),
        (2, "Menu\n ", None, "b"),
        (3, "", None, "a"),
        (4, None, None, "b"),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows), "n_lines")
    stripped = strip_boilerplate(docs, min_sites=2)
    assert stripped.columns == docs.columns
    assert_rows_equal(
        check_passthrough_and_collect(stripped, "doc_id", "text"),
        [(1, "Story"), (3, ""), (4, None)],
    )


def test_removes_footer_but_preserves_reprinted_article(spark, any_size):
    lead = generate_text("lead", 40)
    body = generate_text("body", 90)
    notice = generate_text("notice", 70)
    cases = [
        (f"{generate_text(site, 30)}\nFooter", generate_text(site, 30), site)
        for site in "abc"
    ]
    cases += [
        (f"{lead}\n\n{body}\nFooter", f"{lead}\n\n{body}", site)
        for site in ["a", "b", "c", "d", None]
    ]
    cases += [
        (f"Edited {lead}\n{body}", f"Edited {lead}\n{body}", "e"),
        ("Footer", "", "f"),
    ]
    # The notice never appears as a standalone page, so it is removed even though it makes up most of each page it is on.
    cases += [
        (f"{generate_text(site, 5)}\n{notice}", generate_text(site, 5), site)
        for site in "ghi"
    ]
    cases = [(i, *case) for i, case in enumerate(cases)]
    cases += [cases[0]] * 30 + [
        cases[3],
        *[(doc_id, text, text, "a") for doc_id, text in make_edge_case_rows()],
    ]
    docs = create_documents_df(
        spark, [(doc_id, text, None, site) for doc_id, text, _, site in cases]
    )
    result = remove_boilerplate(
        with_conflicting_columns(docs, "share", "lines"),
        min_sites=3,
        spare_reprints=True,
    )
    assert_rows_equal(
        check_passthrough_and_collect(result, "doc_id", "text"),
        [(doc_id, cleaned) for doc_id, _, cleaned, _ in cases],
    )


def test_empty_table_returns_no_rows(spark):
    assert remove_boilerplate(create_documents_df(spark, [])).collect() == []
    assert (
        remove_boilerplate(
            create_documents_df(spark, []), spare_reprints=True
        ).collect()
        == []
    )


def test_query_matches_reference_sql(spark, large_data_dir):
    result = queries.boilerplate_removal(spark, large_data_dir)
    assert_matches_duckdb(result, sql.BOILERPLATE_REMOVAL, large_data_dir)
