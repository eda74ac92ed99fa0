"""Tests for the JSON Lines readers. All corrupted lines are synthetic."""

import codecs
import json
from pathlib import Path
from random import Random

import pytest

from dinecast import schemas
from dinecast.schemas import DOUBLE, INT, LONG, TEXT
from dinecast.sources import json_lines
from dinecast.sources.json_lines import (
    MalformedLineError,
    read_jsonl_head,
    read_jsonl_tolerant,
)
from dinecast.sources.lines import number_lines, read_lines, write_lines
from tests.support import SMALL_SPLITS_CONF, assert_rows_equal, settings, table

RECORD_SCHEMA = schemas.columns(name=TEXT, stars=DOUBLE, votes=INT, total=LONG)
LINES_SCHEMA = schemas.INPUT_TABLES["business_lines"]


def parse_in_python(line: bytes) -> tuple:
    """Return a line's expected status and fields, using Python's decoder and JSON parser as the reference."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    text = line.decode(errors="replace")
    if not text.strip():
        return ("blank",)
    try:
        record = json.loads(text.strip(), parse_constant=reject_constant)
    except ValueError:
        record = None
    if not isinstance(record, dict):
        return ("malformed",)
    name, stars, votes, total = map(record.get, RECORD_SCHEMA.names)
    status = "clean" if text.encode() == line else "repaired"
    stars = float(stars) if type(stars) in (int, float) else None
    return (
        status,
        name if isinstance(name, str) else None,
        stars,
        to_int_or_none(votes, 31),
        to_int_or_none(total, 63),
    )


def to_int_or_none(value: object, bits: int) -> int | None:
    is_valid_int = (
        type(value) in (int, float) and -(2**bits) <= value < 2**bits and value % 1 == 0
    )
    return int(value) if is_valid_int else None


def assert_matches_python_parser(spark, lines: list[bytes]) -> None:
    parsed = json_lines.parse_json_lines(
        table(spark, LINES_SCHEMA, enumerate(lines)), RECORD_SCHEMA
    ).orderBy("src_pos")
    for line, row in zip(lines, parsed.drop("src_pos", "line").collect(), strict=True):
        expected = parse_in_python(line)
        assert tuple(row)[: len(expected)] == expected, line


def write_numbered_json_lines(path: Path, numbers: range, padding: int = 0) -> None:
    path.write_text(
        "".join(
            json.dumps({"total": number, "text": "x" * padding}) + "\n"
            for number in numbers
        )
    )


def test_edge_cases_match_python_parser(spark):
    lines = [
        *(
            "",
            " \t\r",
            "\u3000",
            "42",
            "null",
            '""',
            "[]",
            "[{}]",
            "{}",
            " {} ",
            "\u00a0{}\r",
            "{},{}",
            "{}{}",
            "{}]",
        ),
        *(
            '{"name":"a",}',
            "{'name':'a'}",
            '{name:"a"}',
            '{"name":"a"} x',
            '{"name":"a"}] x',
            '{"name":"a',
            "{} // x",
        ),
        *(
            '{"stars":NaN}',
            '{"x":Infinity}',
            '{"stars":01}',
            '{"stars":+1}',
            '{"stars":.5}',
            '{"x":[1,]}',
        ),
        *(
            '{"name":"a\tb"}',
            '{"x":"\\q"}',
            '{"name":"a\\x, "stars":1}',
            '{},{"_end":0}]',
            '{"_end":"mine"}',
        ),
        *(
            '{"name":5}',
            '{"name":true}',
            '{"name":["a"]}',
            '{"name":{"a":1,"a":2},"stars":1}',
            '{"name":"5"}',
        ),
        *(
            '{"name":""}',
            '{"name":"a","name":"b"}',
            '{"x":{"name":"a"}}',
            '{"n\\u0061me":"\\u00e9\\n"}',
        ),
        *(
            '{"stars":"4"}',
            '{"stars":"NaN"}',
            '{"stars":""}',
            '{"stars":true}',
            '{"stars":4}',
            '{"stars":-1.5e1}',
        ),
        *(
            '{"votes":5.0}',
            '{"votes":5.5}',
            '{"votes":1e2}',
            '{"votes":2147483648}',
            '{"votes":"5"}',
            '{"total":true}',
        ),
        *(
            '{"total":9223372036854775807}',
            '{"total":9223372036854775808}',
            '{"total":12.0}',
            '{"total":"12"}',
        ),
        *(
            '{"total":1e3}',
            '{"total":100.00}',
            '{"total":12.5}',
            '{"total":0.0}',
            '{"TOTAL":1}',
        ),
    ]
    assert_matches_python_parser(spark, [line.encode() for line in lines])


def test_each_invalid_byte_sequence_becomes_one_replacement_character(spark):
    rng = Random(1)
    alphabet = b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xe2\xed\xef\xf0\xf4\xf5\xff"
    names = [bytes(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in range(3000)]
    assert_matches_python_parser(
        spark, [b'{"name":"%s"}' % name for name in [*names, "\ufffd".encode()]]
    )


def test_randomly_corrupted_lines_match_python_parser(spark):
    rng = Random(2)
    valid_line = '{"name": "Caf\\u00e9 \\"é\\"", "x": {"a": [1, null]}, "stars": 4.5, "votes": 3, "total": 12}'.encode()
    lines = []
    for _ in range(5000):
        line = bytearray(valid_line)
        for _ in range(rng.randint(1, 2)):
            start = rng.randrange(len(line))
            line[start : start + rng.choice((0, 1, 1, 9))] = rng.choices(
                b"{}[]\",:\\ 0.e-'\t\xff", k=1
            )
        lines.append(bytes(line))
    assert_matches_python_parser(spark, lines)


def test_file_round_trip_preserves_line_bytes_and_order(spark, tmp_path):
    prefixes = [codecs.BOM_UTF8, b"", b"\r", b"a\rb", b"\xff\xfe", b" "]
    lines = [
        prefixes[number % 6] + str(number).encode() * (number % 5)
        for number in range(3000)
    ]
    shuffled = table(
        spark, LINES_SCHEMA, [(7 * number, line) for number, line in enumerate(lines)]
    ).repartition(5)
    write_lines(shuffled, str(tmp_path / "lines"))
    with settings(spark, SMALL_SPLITS_CONF):
        numbered = number_lines(read_lines(spark, str(tmp_path / "lines")))
    assert_rows_equal(
        numbered.selectExpr("src_pos", "binary(line)"), enumerate(lines, start=1)
    )


@pytest.mark.parametrize("limit", [None, 0, 1, 25, 300, 5000])
def test_read_head_preserves_file_order_across_parts_and_splits(spark, tmp_path, limit):
    for index, part in enumerate((9, 10, 100)):
        write_numbered_json_lines(
            tmp_path / f"part {part}.json",
            range(100 * index + 1, 100 * index + 101),
            padding=900,
        )
    with settings(spark, SMALL_SPLITS_CONF):
        head = read_jsonl_head(spark, str(tmp_path), RECORD_SCHEMA, limit)
    assert_rows_equal(
        head.select("src_pos", "total"),
        [(number, number) for number in range(1, 301)][:limit],
    )


def test_read_head_does_not_open_files_beyond_limit(spark, tmp_path):
    write_numbered_json_lines(tmp_path / "1.json", range(1000))
    (tmp_path / "2.json.gz").write_bytes(
        b"reading this would fail, as it is no gzip file"
    )
    assert read_jsonl_head(spark, str(tmp_path), RECORD_SCHEMA, limit=10).count() == 10


def test_strict_read_fails_only_on_malformed_lines_within_limit(spark, tmp_path):
    path = tmp_path / "reviews.json"
    path.write_text('{"total":1}\n\n{"total":3}\n{"total":\n')
    assert_rows_equal(
        read_jsonl_head(spark, str(path), RECORD_SCHEMA, limit=3).select(
            "src_pos", "total"
        ),
        [(1, 1), (3, 3)],
    )
    with pytest.raises(MalformedLineError, match="the first is line 4"):
        read_jsonl_head(spark, str(path), RECORD_SCHEMA, limit=4)


def test_tolerant_read_counts_malformed_but_not_blank_lines(spark, tmp_path, caplog):
    path = tmp_path / "businesses.json"
    path.write_bytes(b'{"name":"a"}\n\n  \n42\n{"name":"b\xff"}\r\n{"name":')
    assert_rows_equal(
        read_jsonl_tolerant(spark, str(path), RECORD_SCHEMA).select("src_pos", "name"),
        [(1, "a"), (5, "b\ufffd")],
    )
    assert "Skipped 2 malformed lines" in caplog.text
