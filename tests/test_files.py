"""Byte-level tests for reading and writing delimited files. Malformed files are synthetic."""

from __future__ import annotations

import hashlib
from datetime import date
from decimal import Decimal
from itertools import product
from random import Random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import spark_partition_id, substring_index

from ledgerload.errors import (
    MalformedFileError,
    LoadError,
    MissingFilesError,
    RecordTooLongError,
)
from ledgerload.feeds import (
    COMMA_CP1251,
    COMMA_UTF8,
    SEMICOLON_CP1252,
    SEMICOLON_UTF8,
    Dialect,
    Feed,
)
from ledgerload.functions.kinds import TEXT
from ledgerload.scratch import materialize
from ledgerload.session import configure, temporary_settings
from ledgerload.sinks.delimited import format_record, write_delimited
from ledgerload.sources import deliveries, large_files
from ledgerload.sources.files import (
    MAX_WHOLE_FILE_BYTES,
    highest_priority_fault,
    read_feed,
    scan_feed,
)
from tests import awkward, by_hand
from tests.comparison import assert_rows_equal
from tests.rows import create_df, put

parametrize_readers = pytest.mark.parametrize(
    "limit", [MAX_WHOLE_FILE_BYTES, 0], ids=["whole", "split"]
)


def create_two_column_feed(dialect: Dialect = SEMICOLON_UTF8) -> Feed:
    return Feed("pairs", dialect, {"a": TEXT, "b": TEXT})


@parametrize_readers
def test_maps_columns_by_header_per_file(spark, tmp_path, limit):
    contents = (
        b"\xef\xbb\xbfa;b\r\n1; x \r\n\r\n",
        b'\n"b";"a"\n"x ""y""; z";"two\r\nlines"\n"NA";007',
        b'b\nonly\n""\n',
        b"a;b\nshort\n;\n",
        b"a;b\n",
    )
    for file_id, content in enumerate(contents):
        put(tmp_path / f"{file_id}.csv", content)
    expected = [
        ("1", " x "),
        ("two\r\nlines", 'x "y"; z'),
        ("007", None),
        (None, "only"),
        (None, None),
        ("short", None),
        (None, None),
    ]
    assert_rows_equal(
        read_feed(
            spark, str(tmp_path), create_two_column_feed(), whole_file_bytes=limit
        ),
        expected,
    )


@parametrize_readers
@pytest.mark.parametrize(
    ("dialect", "content", "row"),
    [
        (SEMICOLON_CP1252, b"a;b\n\x80\xe9;\x8a,\x89\n", ("€é", "Š,‰")),
        (
            COMMA_CP1251,
            b'a,b\r\n\xc2\xea\xeb\xe0\xe4,"\xb8""\xf0\n\xb9\xff"\r\n',
            ("Вклад", 'ё"р\n№я'),
        ),
        (Dialect("|"), b'a|b\n"x|y"|\\\n', ("x|y", "\\")),
    ],
    ids=["cp1252", "cp1251", "bar"],
)
def test_dialects(spark, tmp_path, limit, dialect, content, row):
    path = put(tmp_path / "f.csv", content)
    assert_rows_equal(
        read_feed(spark, path, create_two_column_feed(dialect), whole_file_bytes=limit),
        [row],
    )


@parametrize_readers
def test_reports_faults_per_file(spark, tmp_path, limit):
    faults = {
        b"a;b\n1;\xff\n": "bad_encoding",
        b"a;\xff\n": "bad_encoding",
        b'a;b\n1;"open\n2;3\n': "bad_quoting",
        b'a;b\n1;"x"y\n': "bad_quoting",
        b'a;b\n1;x"y\n2;3\n4;x"y\n': "bad_quoting",
        b"a;b\n1;x\ry\n": "bad_quoting",
        b"\r\n\n": "no_header",
        b"a;a\n1;2\n": "bad_header",
        b"a;B\n": "bad_header",
        b"a;b\n1;2\n1;2;\n": "long_record",
    }
    for file_id, content in enumerate([*faults, b"a;b\n1;2\n"]):
        put(tmp_path / str(file_id), content)
    df = scan_feed(
        spark, str(tmp_path), create_two_column_feed(), whole_file_bytes=limit
    )
    faults_df = df.select(
        substring_index("_path", "/", -1).cast("int"), "_fault"
    ).dropna()
    assert_rows_equal(faults_df.distinct(), enumerate(faults.values()))


def test_short_inputs_match_reference_parser(spark):
    texts = [
        "".join(chars) for size in range(7) for chars in product('a;"\r\n', repeat=size)
    ]
    rows = [(text, "pairs", f"a;b\n{text}".encode()) for text in texts]
    inbox_df = create_df(spark, "id string, feed string, content binary", *rows)
    files_df = deliveries.inspect_files(inbox_df, [create_two_column_feed()])

    expected_faults, expected_records = [], []
    for text in texts:
        parsed = by_hand.split_records(text, ";")
        if parsed is None or any(len(record) > 2 for record in parsed):
            expected_faults.append(
                (text, "bad_quoting" if parsed is None else "long_record")
            )
        else:
            expected_records += [
                (text, n, *[*record, None][:2])
                for n, record in enumerate(parsed, start=1)
            ]
    assert_rows_equal(
        deliveries.faulty(files_df).select("id", "fault"), expected_faults
    )
    assert_rows_equal(
        deliveries.extract_raw_rows(
            files_df, create_two_column_feed(), ["id", "record_no"]
        ),
        expected_records,
    )


@parametrize_readers
@pytest.mark.parametrize("encoding", ["utf-8", "cp1251", "cp1252"])
def test_short_file_faults_and_rows_match_reference_parser(
    spark, tmp_path, limit, encoding
):
    """Use short inputs as both file body and header, with and without a byte-order mark."""
    max_length = 4 if encoding == "utf-8" else 2
    sizes = range(max_length + 1)
    texts = [
        bytes(chars) for size in sizes for chars in product(b'a;"\r\n', repeat=size)
    ]
    contents = [b"a;b\n" + text for text in texts]
    short_inputs = [text for text in texts if 0 < len(text) < max_length]
    short_inputs += [b"a;b\n1;2" + text for text in short_inputs] + [
        b"\na\n1",
        b'"a\nb"\n1\n',
        b'x\n"1',
    ]
    short_inputs += [b'x\n"1\n\x81\x98', b"\x81\x98\n1\r", b'a\n1;2\n"']
    contents += [
        b"\xef\xbb\xbf",
        *short_inputs,
        *(b"\xef\xbb\xbf" + text for text in short_inputs),
    ]

    expected_faults, expected_records = [], []
    for file_id, content in enumerate(contents):
        put(tmp_path / str(file_id), content)
        status, rows = by_hand.parse_file(content, ";", encoding, ["a", "b"])
        if status == "sound":
            header, *rows = rows
            expected_records += [
                (file_id, *map(dict(zip(header, row)).get, "ab")) for row in rows
            ]
        else:
            expected_faults.append((file_id, status))

    feed = create_two_column_feed(Dialect(";", encoding))
    with temporary_settings(spark, {"spark.sql.files.openCostInBytes": "1000"}):
        rows = scan_feed(spark, str(tmp_path), feed, whole_file_bytes=limit)
        rows = materialize(
            rows.withColumn("file", substring_index("_path", "/", -1).cast("int"))
        )
    faults_df = rows.groupBy("file").agg(highest_priority_fault("_fault")).dropna()
    assert_rows_equal(faults_df, expected_faults)
    assert_rows_equal(
        rows.join(faults_df, "file", "left_anti").select("file", "a", "b"),
        expected_records,
    )


def test_missing_empty_and_malformed_files_raise(spark, tmp_path):
    for path in (tmp_path, tmp_path / "absent.csv"):
        with pytest.raises(MissingFilesError):
            read_feed(spark, str(path), create_two_column_feed())
    with pytest.raises(SparkRuntimeException, match="long_record in .*long.csv"):
        read_feed(
            spark, put(tmp_path / "long.csv", b"a\n1;2\n"), create_two_column_feed()
        ).count()
    put(tmp_path / "no bytes.csv", b"")
    with pytest.raises(MalformedFileError, match="no_header in .*no bytes.csv"):
        read_feed(spark, str(tmp_path), create_two_column_feed())


@pytest.mark.parametrize(("split_bytes", "open_cost"), [(997, 997), (9001, 0)])
def test_large_files_split_at_any_byte(spark, tmp_path, split_bytes, open_cost):
    rng = Random(split_bytes)
    texts = [*awkward.TEXTS[:-1], "1;2\n" * 700, '"\n"\n', 'a";"b\nc']
    files = [
        [rng.choices(texts, k=2) for _ in range(size)] for size in (200, 70, 3, 1, 40)
    ]
    for file_id, rows in enumerate(files):
        text = awkward.render_delimited(
            [["a", "b"], *rows], ";", rng.choice(["\n", "\r\n", "\n\n"])
        )
        put(tmp_path / f"{file_id}.csv", text.encode())
    split_settings = {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.files.openCostInBytes": str(open_cost),
    }
    with temporary_settings(configure(spark), split_settings):
        rows = read_feed(
            spark, str(tmp_path), create_two_column_feed(), whole_file_bytes=50
        )
        actual = rows.withColumn("task", spark_partition_id()).collect()

    expected = [map(by_hand.filled, row) for rows in files for row in rows]
    assert_rows_equal([row[:2] for row in actual], expected)
    assert len({row.task for row in actual}) > len(files)


def test_unterminated_quote_is_not_buffered_as_one_record(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(large_files, "MAX_RECORD_BYTES", 100)
    path = put(tmp_path / "f.csv", b'a;b\n1;"open\n' + b"2;3\n" * 50)
    df = scan_feed(spark, path, create_two_column_feed(), whole_file_bytes=0)
    assert_rows_equal(df.agg(highest_priority_fault("_fault")), [("bad_quoting",)])


def test_oversized_record_error_includes_size_and_path(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(large_files, "MAX_RECORD_BYTES", 100)
    path = put(tmp_path / "f.csv", b'a;b\n1;"' + b"line\n" * 50 + b'"\n')
    with pytest.raises(RecordTooLongError, match="255 bytes in .*f.csv"):
        read_feed(spark, path, create_two_column_feed(), whole_file_bytes=0)


def test_writes_expected_bytes(spark, tmp_path):
    df = create_df(
        spark,
        "day date, text string, amount decimal(23,8)",
        (date(2018, 1, 31), " П ", Decimal(0)),
        (None, 'a,"b"\r\n', Decimal("-0.00000001")),
        (date(1, 1, 1), "", None),
    )
    put(tmp_path / "out" / "older.csv", b"older")
    write_delimited(df.coalesce(1), str(tmp_path / "out"))

    records = ["2018-01-31, П ,0.0", ',"a,""b""\r\n",-0.00000001', "0001-01-01,,"]
    expected = "".join(f"{line}\n" for line in ["day,text,amount", *records]).encode()
    assert [path.read_bytes() for path in (tmp_path / "out").glob("*.csv")] == [
        expected
    ]
    assert [row[0] for row in df.select(format_record(df.schema)).collect()] == records


def test_does_not_overwrite_directory_with_unrelated_files(spark, tmp_path):
    notes_path = tmp_path / "notes.txt"
    notes_path.write_text("keep")
    with pytest.raises(LoadError, match="more than earlier output"):
        write_delimited(spark.range(1), str(tmp_path))
    assert notes_path.exists()


def test_single_column_nulls_round_trip(spark, tmp_path):
    write_delimited(create_df(spark, "a string", ("x",), (None,), ("",)), str(tmp_path))
    df = read_feed(spark, str(tmp_path), Feed("one", COMMA_UTF8, {"a": TEXT}))
    assert_rows_equal(df, [("x",), (None,), (None,)])


@settings(
    max_examples=4,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(st.text('";,\r\n\\ a'), st.none() | st.text()),
        min_size=40,
        max_size=60,
    )
)
def test_arbitrary_text_round_trips(spark, tmp_path, rows):
    write_delimited(
        create_df(spark, "a string, b string", *rows), str(tmp_path), SEMICOLON_UTF8
    )
    expected = [map(by_hand.filled, row) for row in rows]
    assert_rows_equal(
        read_feed(spark, str(tmp_path), create_two_column_feed()), expected
    )
