"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import assert_rows_equal, table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

SYLLABLES = (
    "ba ke lo mi nu ra sto vel dor an ith shu pe qui zan tre go fy wex jol cra hum isp ud bri ot sem ack ny ple"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n\n",
    "x",
    "One two",
    "nul\0byte nul\0 \0",
    "no break line\u0085next \u001fsep",
    "İstanbul ẞ ΣΑΣ 東京 🙂🙂 é J̌",
    "12345 !!! ###",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "document _document _found _result _draw _lane _within _overall _ranked _placement _best _leaks _borders _number "
    "_was_cut count block line number site size row features rank n start end"
).split() + ["dotted.name"]


def generate_text(seed: object, n_words: int, syllables: Sequence[str] = ()) -> str:
    """Generate sentences of synthetic words, a few of which occur frequently."""
    rng = random.Random(str(seed))
    syllables = syllables or SYLLABLES

    def generate_word() -> str:
        word = "".join(rng.choices(syllables, k=rng.choice([1, 1, 2, 3, 3])))
        return word + "." if rng.random() < 0.1 else word

    return " ".join(generate_word() for _ in range(n_words))


def replace_random_words(text: str, n_edits: int, seed: object) -> str:
    """Return `text` with up to `n_edits` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows covering unusual and very long texts, duplicates, an ID with two texts, and null and negative IDs."""
    duplicate_row = (first_id + 50, generate_text("twice", 60))
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        (first_id + 20, None),
        (first_id + 21, generate_text("long", 130_000)),
        duplicate_row,
        duplicate_row,
        (first_id + 51, generate_text("one id", 40)),
        (first_id + 51, generate_text("same id", 40)),
        (None, generate_text("no id", 40)),
        (None, None),
        (-7, generate_text("negative", 30)),
    ]


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from (doc_id, text, lang, source) rows; `lang` and `source` default to null."""
    return table(spark, DOCUMENTS_SCHEMA, [(*row, None, None)[:4] for row in rows])


def with_conflicting_columns(docs: DataFrame, *output_columns: str) -> DataFrame:
    """Add a map column, plus columns whose names collide with internal columns and with `output_columns`."""
    conflicting = {
        name: lit("mine") for name in (*CONFLICTING_COLUMNS, *output_columns)
    }
    return docs.withColumns({**conflicting, "mapping": create_map(lit("a"), lit(1))})


def check_passthrough_and_collect(result: DataFrame, *columns: str) -> list[tuple]:
    """Assert that the passthrough columns from `with_conflicting_columns` are preserved, then collect `columns`."""
    assert len(set(result.columns)) == len(result.columns)
    rows = result.toArrow()
    assert (
        all(set(rows[name].to_pylist()) == {"mine"} for name in CONFLICTING_COLUMNS)
        and "mapping" in rows.column_names
    )
    return list(zip(*[rows[name].to_pylist() for name in columns]))


def assert_matches_duckdb(result: DataFrame, query: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS SELECT * FROM read_parquet('{data_dir}/documents.parquet')"
        )
        expected = connection.sql(query)
        assert result.columns == expected.columns
        assert_rows_equal(result, expected.fetchall())
