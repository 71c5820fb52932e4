"""Tests for reading CSV files and records. All edge-case and malformed records are synthetic."""

from __future__ import annotations

import csv
import gzip
import io
import random
from collections import Counter

import pytest

from tests.samples import make_customer, write_csv
from tests.support import assert_rows, make_df, settings
from tillhouse.catalog import UNDECLARED
from tillhouse.sources import csv_splitting
from tillhouse.sources.csv_files import REJECTED, HeaderError, read_csv
from tillhouse.sources.csv_records import parse_records

SELLER_HEADER = "seller_id,seller_zip_code_prefix,seller_city,seller_state\n"
SELLER_FIELDS = SELLER_HEADER.strip().split(",")


def make_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(1)
    fragments = ['"', '""', ",", "\\", '\\"', "\n", "\r", "\r\n", " ", "\t", "#", "'"]
    fragments += ["a", "é", "📦", "\0", "\x1a", "\u2028", "\ufeff"]
    return ["".join(rng.choices(fragments, k=rng.randint(1, 6))) for _ in range(count)]


@pytest.fixture(params=["whole files", "split files"])
def read(spark, request):
    """Yield a `read_csv` wrapper, parametrized to use one task per file or 4 kB splits."""

    def read_file(path, source: str, declared_only: bool = True):
        df = read_csv(spark, str(path), source)
        return df.drop(UNDECLARED, REJECTED) if declared_only else df

    split_size = "4k" if request.param == "split files" else "128m"
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_size}):
        yield read_file


@pytest.fixture
def read_text(read, tmp_path):
    def write_and_read(text: str, source: str = "sellers", **options):
        (tmp_path / "file.csv").write_bytes(text.encode())
        return read(tmp_path / "file.csv", source, **options)

    return write_and_read


def test_round_trip_preserves_arbitrary_text(read, tmp_path):
    texts = [*make_edge_case_texts(2000), "x" * 100_000, "a,b,c\n" * 3000]
    rows = [make_customer(text, str(index), text) for index, text in enumerate(texts)]
    write_csv(tmp_path / "customers.csv", "customers", rows)
    expected = [tuple(row.values()) for row in rows]
    assert_rows(read(tmp_path / "customers.csv", "customers"), expected)


@pytest.mark.parametrize("line_breaks", [False, True])
def test_large_file_is_split_across_partitions(spark, tmp_path, line_breaks):
    texts = [
        text
        for text in make_edge_case_texts(3000)
        if line_breaks or not {"\r", "\n"} & set(text)
    ]
    rows = [make_customer(str(index), text, text) for index, text in enumerate(texts)]
    write_csv(tmp_path / "customers.csv", "customers", rows)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        df = read_csv(spark, str(tmp_path / "customers.csv"), "customers")
        actual = (
            df.drop(UNDECLARED, REJECTED)
            .selectExpr("*", "spark_partition_id()")
            .collect()
        )
    assert Counter(row[:-1] for row in actual) == Counter(
        tuple(row.values()) for row in rows
    )
    assert len({row[-1] for row in actual}) > 3


@pytest.mark.parametrize("record", ["o2,1,card,1,12,50", 'o2,1,"card"s,1,12'])
def test_rejects_malformed_single_line_record(read_text, record):
    header = (
        "order_id,payment_sequential,payment_type,payment_installments,payment_value"
    )
    with pytest.raises(Exception, match="Malformed record"):
        read_text(f"{header}\no1,1,card,1,12\n{record}\n", "payments").collect()


def test_resolves_columns_by_name_without_data_loss(read_text):
    header = "note,payment_value,payment_type,order_id,payment_installments,payment_sequential"
    text = f'{header}\r\nx,007,"NA",o1,N/A,3.0\r\ny,none, NA,o2,many,\r\n'
    df = read_text(text, "payments", declared_only=False)
    valid_row, rejected_row = df.orderBy("order_id").collect()
    assert tuple(valid_row) == ("o1", 3, None, None, "007", None, {"note": "x"}, None)
    raw_values = ["y", "none", " NA", "o2", "many", None]
    assert rejected_row[REJECTED] == dict(zip(header.split(","), raw_values))


def test_undeclared_columns_may_have_any_name(read_text):
    text = 'a.b,"`c, d",,fields,' + SELLER_HEADER + "1,2,3,4,s1"
    (row,) = read_text(text, declared_only=False).collect()
    assert row[UNDECLARED] == {"a.b": "1", "`c, d": "2", "column_3": "3", "fields": "4"}


def test_header_and_records_may_use_different_line_endings(read_text):
    df = read_text(SELLER_HEADER + "s1,1,alba,AA\r\ns2,1,alba,NA\r\n")
    assert_rows(df.select("seller_id", "seller_state"), [("s1", "AA"), ("s2", None)])


def test_keeps_record_identical_to_header(read_text):
    header = "product_category_name,product_category_name_english"
    df = read_text(f"\n{header}\nlivros,books\n{header}\n", "category_translation")
    assert_rows(df, [("livros", "books"), tuple(header.split(","))])


@pytest.mark.parametrize("other_city", ["x", '"x\ny"'])
def test_rejects_text_after_closing_quote_with_or_without_multiline_records(
    read_text, other_city
):
    with pytest.raises(Exception, match='Malformed record in the sellers file: "a" ,'):
        read_text(
            f'line_no,{SELLER_HEADER}1,s0,1,{other_city},AA\n"a" ,s1,1,x,AA\n'
        ).collect()


@pytest.mark.parametrize(
    "text", ["", "\n", "seller_id," + SELLER_HEADER, '"' + SELLER_HEADER]
)
def test_rejects_missing_or_invalid_header(spark, tmp_path, text):
    (tmp_path / "sellers.csv").write_text(text)
    with pytest.raises(HeaderError):
        read_csv(spark, str(tmp_path / "sellers.csv"), "sellers")


def test_strips_byte_order_mark_from_header(read_text):
    df = read_text("\ufeff" + SELLER_HEADER + "s1,01409,alba,AA\n")
    assert_rows(df.drop("line_no"), [("s1", "01409", "alba", "AA")])


def test_rejects_missing_columns(read_text):
    with pytest.raises(HeaderError, match="seller_city, seller_state"):
        read_text("seller_id,seller_zip_code_prefix\ns1,01409\n")


def test_short_records_are_padded_and_blank_lines_skipped(read_text):
    df = read_text(SELLER_HEADER + 's1,5" disk\n\ns2,"1\n\n2"\ns3')
    assert_rows(
        df.drop("line_no"),
        [
            ("s1", '5" disk', None, None),
            ("s2", "1\n\n2", None, None),
            ("s3", None, None, None),
        ],
    )


def test_rejects_record_with_too_many_fields(read_text):
    df = read_text(SELLER_HEADER + "s1,1,alba,AA\ns2,1,alba, zone 4,AA\n")
    with pytest.raises(
        Exception, match="Malformed record in the sellers file: s2,1,alba, zone 4"
    ):
        df.collect()


def test_unclosed_quote_raises_instead_of_consuming_next_record(read_text):
    with pytest.raises(Exception, match="Malformed record"):
        read_text(
            SELLER_HEADER + 's0,1,x,AA\ns1,1,"alba,AA\ns2,1,"borda",AA\n'
        ).collect()


def test_preserves_quoted_line_endings_and_rejects_unclosed_quote_at_eof(read_text):
    trailing_lines = "\ns2,1,borda,BB" * 999
    text = f'{SELLER_HEADER}s1,1,alba,"AA{trailing_lines}'.replace("\n", "\r\n")
    valid_df = read_text(f'{text}"\r\n')
    assert_rows(
        valid_df.select("seller_state"),
        [("AA" + trailing_lines.replace("\n", "\r\n"),)],
    )
    with pytest.raises(
        Exception, match='Malformed record in the sellers file: s1,1,alba,"AA'
    ):
        read_text(text).collect()


def test_rejects_record_exceeding_line_limit(read_text, monkeypatch):
    monkeypatch.setattr(csv_splitting, "MAX_RECORD_LINES", 3)
    with pytest.raises(Exception, match="Malformed record of over 3 lines"):
        read_text(SELLER_HEADER + 's1,1,"a\nb\nc\nd",AA\n').collect()


def test_each_part_file_uses_its_own_header(read, tmp_path):
    (tmp_path / "part 1.csv").write_text(SELLER_HEADER + "s1,1,alba,AA\n")
    (tmp_path / "part 2.csv").write_text(
        ",".join(reversed(SELLER_FIELDS)) + "\nBB,borda,2,s2\n"
    )
    first, second = sorted(read(tmp_path, "sellers").collect())
    assert (first[1:], second[1:]) == (
        ("s1", "1", "alba", "AA"),
        ("s2", "2", "borda", "BB"),
    )
    assert first.line_no < second.line_no


def test_line_numbers_are_ordered_by_file_name_and_position(read, tmp_path):
    (tmp_path / "part 2.csv").write_text(
        SELLER_HEADER + "c,1,x,y\n" + "d,1,x,y\n" * 2000 + "e"
    )
    compressed = gzip.compress(f"{SELLER_HEADER}a,,,\nb,,,\n".encode())
    (tmp_path / "part 1.csv.gz").write_bytes(compressed)
    rows = sorted(read(tmp_path, "sellers").collect())
    assert "".join(row.seller_id for row in rows) == "abc" + "d" * 2000 + "e"
    assert len({row.line_no for row in rows}) == len(rows)


def parse_seller_records(spark, texts):
    records_df = make_df(
        spark, list(enumerate(texts)), "line_no bigint, csv_text string"
    )
    return parse_records(records_df, "sellers").select(
        "csv_text", *SELLER_FIELDS, "malformed"
    )


def test_records_are_parsed_or_flagged_as_malformed(spark):
    well_formed = {
        "a,01409, x ,y": ("a", "01409", " x ", "y"),
        '"a","","x ""q"", \n",NA': ("a", None, 'x "q", \n', None),
        'a,5" disk,\\': ("a", '5" disk', "\\", None),
        ' "a"': (' "a"', None, None, None),
        ",,,": (None, None, None, None),
        '""""': ('"', None, None, None),
    }
    malformed = ["a,b,c,d,", '"a,b', '"a"x,b', '"a" ,b', "a,b\n", "a\rb", '"a""']
    assert_rows(
        parse_seller_records(spark, [*well_formed, *malformed, "", None]),
        [(text, *fields, False) for text, fields in well_formed.items()]
        + [(text, None, None, None, None, True) for text in malformed],
    )


def test_csv_writer_records_round_trip(spark):
    texts = [*make_edge_case_texts(799), '"' * 50_000]
    expected = []
    for start in range(0, len(texts), 4):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(texts[start : start + 4])
        expected.append(
            (buffer.getvalue().removesuffix("\r\n"), *texts[start : start + 4], False)
        )
    assert_rows(parse_seller_records(spark, [row[0] for row in expected]), expected)
