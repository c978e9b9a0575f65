"""Test that CSV reads preserve field values and row order, with and without file splitting."""

import random
from itertools import product

import pyarrow.parquet as pq
import pytest

from cartlake.functions.csv_sql import is_standalone_record_sql
from cartlake.sources.csv_files import read_csv_table
from tests.made_up import EDGE_CASE_FIELDS, format_csv
from tests.plain_csv import read_records, get_padded_rows
from tests.support import list_data_files, get_physical_plan, collect_rows, settings

HEADER = ["id", "b", "c"]
STRING_TYPES = dict.fromkeys(HEADER, "string")
ONE_LINE_FIELDS = [field for field in EDGE_CASE_FIELDS if "\n" not in field]
FIELDS_WITH_LINE_BREAKS = EDGE_CASE_FIELDS + ["\n\n", '"\n"', "\r", ',"\r\n']
TINY_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": "700"}


@pytest.fixture(params=["whole", "split"])
def splitting(request, spark):
    with settings(spark, TINY_SPLITS_CONF if request.param == "split" else {}):
        yield request.param


def generate_records(fields, count=300, seed=1):
    rng = random.Random(seed)
    return [
        [str(index), *rng.choices(fields, k=rng.choice([0, 1, 2, 2, 2, 2]))]
        for index in range(count)
    ]


def read_in_order(spark, path, column_types=STRING_TYPES):
    return collect_rows(
        read_csv_table(spark, str(path), column_types)
        .orderBy("line_no")
        .drop("line_no")
    )


def write(path, text):
    path.write_bytes(text.encode())
    return path


@pytest.mark.parametrize(
    "fields", [FIELDS_WITH_LINE_BREAKS, ONE_LINE_FIELDS], ids=["breaks", "flat"]
)
@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r\n\r\n"])
@pytest.mark.parametrize("quote_all", [False, True])
def test_preserves_edge_case_fields_and_row_order(
    spark, tmp_path, splitting, fields, line_end, quote_all
):
    text = "\ufeff" + format_csv(
        [HEADER, *generate_records(fields)], line_end, quote_all
    )
    assert read_in_order(spark, write(tmp_path / "t.csv", text)) == get_padded_rows(
        read_records(text)
    )


@pytest.mark.parametrize(
    "fields", [EDGE_CASE_FIELDS, ONE_LINE_FIELDS], ids=["breaks", "flat"]
)
def test_files_are_ordered_by_name_regardless_of_size(
    spark, tmp_path, splitting, fields
):
    records = generate_records(fields)
    for name, part in {
        "a b%.csv": records[:5],
        "b+ç.csv": [],
        "c.csv": records[5:250],
        "d": records[250:],
    }.items():
        write(tmp_path / name, format_csv([HEADER, *part]))
    assert read_in_order(spark, tmp_path) == get_padded_rows([HEADER, *records])


def test_preserves_file_order_when_file_list_is_too_large_to_broadcast(
    spark, tmp_path, like_a_cluster
):
    records = generate_records(EDGE_CASE_FIELDS)
    for index in range(3):
        write(
            tmp_path / f"{index}.csv",
            format_csv([HEADER, *records[100 * index : 100 * (index + 1)]]),
        )
    assert "Broadcast" not in get_physical_plan(
        read_csv_table(spark, str(tmp_path), STRING_TYPES)
    )
    assert read_in_order(spark, tmp_path) == get_padded_rows([HEADER, *records])


def test_large_file_is_read_in_parallel(spark, tmp_path):
    single_line_path = write(
        tmp_path / "flat.csv", format_csv([HEADER, *generate_records(ONE_LINE_FIELDS)])
    )
    multiline_path = write(
        tmp_path / "broken.csv",
        format_csv([HEADER, *generate_records(EDGE_CASE_FIELDS)]),
    )
    with settings(spark, TINY_SPLITS_CONF):
        assert (
            read_csv_table(
                spark, str(single_line_path), STRING_TYPES
            ).rdd.getNumPartitions()
            > 3
        )
        assert "Scan csv" not in get_physical_plan(
            read_csv_table(spark, str(multiline_path), STRING_TYPES)
        )


def test_csv_embedded_in_quoted_field_is_not_parsed_as_records(
    spark, tmp_path, splitting
):
    embedded_csvs = [
        "\n" + "a,b,c\n" * line_count + "id,b,c\nd,e,f" for line_count in (0, 1, 3, 400)
    ]
    text = format_csv([HEADER, *generate_records([*embedded_csvs, "x", "y"], count=40)])
    assert read_in_order(spark, write(tmp_path / "t.csv", text)) == get_padded_rows(
        read_records(text)
    )


@pytest.mark.parametrize(
    "further",
    [[], ["a\nb"], ["\x00", 'a\x00,\x00"']],
    ids=["flat", "line break", "NUL"],
)
def test_parser_sentinel_characters_are_read_as_literals(
    spark, tmp_path, splitting, further
):
    sentinels = ["a\uffffb", "\uffff,", "#", " ", "\ufeff", "\u2028", "\x85", *further]
    text = format_csv([HEADER, *product(sentinels, ["a middle field"], sentinels)])
    assert read_in_order(spark, write(tmp_path / "t.csv", text)) == get_padded_rows(
        read_records(text)
    )


def test_header_quoting_may_differ_between_files(spark, tmp_path, splitting):
    records = generate_records(EDGE_CASE_FIELDS)
    write(tmp_path / "a.csv", format_csv([HEADER, *records[:100]]))
    write(tmp_path / "b.csv", format_csv([HEADER, *records[100:]], quote_all=True))
    assert read_in_order(spark, tmp_path) == get_padded_rows([HEADER, *records])


def test_quotes_in_unquoted_fields_are_read_as_literals(spark, tmp_path, splitting):
    text = "id,b,c\n" + '1,5" disk,x\n2,"two\nlines",y\n3,7" disk,"a\nb"\n' * 40
    assert read_in_order(spark, write(tmp_path / "t.csv", text)) == get_padded_rows(
        read_records(text)
    )


@pytest.mark.parametrize("seed", range(3))
def test_fuzzed_csv_matches_reference_parser(spark, tmp_path, splitting, seed):
    rng = random.Random(seed)
    fragments = (
        "".join(rng.choices('"",,a\n\n\r', k=rng.randint(1, 12))) + "\n"
        for _ in range(2500)
    )
    text = "id,b,c\n" + "".join(
        fragment for fragment in fragments if read_records(f"id,b,c\n{fragment}")
    )
    text += '"' + "a field that spans several splits\n" * 90 + '",x\n'
    assert read_in_order(spark, write(tmp_path / "t.csv", text)) == get_padded_rows(
        read_records(text)
    )


def test_long_field_is_not_truncated(spark, tmp_path):
    long_text = 'line with "quotes", and more\r\n' * 40_000
    path = write(tmp_path / "t.csv", format_csv([HEADER, ["1", long_text, "end"]]))
    assert read_in_order(spark, path) == [("1", long_text, "end")]


def test_undeclared_column_types_are_inferred_from_all_values(spark, tmp_path):
    path = write(
        tmp_path / "t.csv",
        "zip,n,x,flag,day,none\n013, 7,1,TRUE,2018-01-05,NA\n020,N/A,1e3,false,,\n",
    )
    df = read_csv_table(spark, str(path)).drop("line_no")
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "bigint",
        "double",
        "boolean",
        "string",
        "double",
    ]
    assert collect_rows(df) == [
        (13, 7, 1.0, True, "2018-01-05", None),
        (20, None, 1000.0, False, None, None),
    ]
    assert [row[0] for row in read_in_order(spark, path, {"zip": "string"})] == [
        "013",
        "020",
    ]


def test_header_only_file_yields_string_columns_with_valid_names(spark, tmp_path):
    df = read_csv_table(spark, str(write(tmp_path / "t.csv", "a,,A,a.b")))
    assert df.drop("line_no").dtypes == [
        (name, "string") for name in ("a", "column_2", "A_3", "a.b")
    ]
    assert df.count() == 0


def test_preserves_existing_line_no_column(spark, tmp_path):
    path = write(tmp_path / "t.csv", "line_no,n\n9,1.0\n4,2\n")
    assert collect_rows(read_csv_table(spark, str(path), {"n": "bigint"})) == [
        (9, 1),
        (4, 2),
    ]


@pytest.mark.parametrize(
    ("record", "message"),
    [
        ("1,2,3,4", "longer than the header"),
        ('1,"two\nlines",3,4', "longer than the header"),
        ('1,"a"b,3', "text after a closing quote"),
        ('1,"never closed,3\n2,b,c', "unclosed quote"),
        ("x,2,3", "Column id is not bigint: x"),
    ],
)
def test_malformed_records_raise_instead_of_dropping_fields(
    spark, tmp_path, splitting, record, message
):
    path = write(tmp_path / "t.csv", "id,b,c\n" + "1,2,3\n" * 200 + record + "\n")
    with pytest.raises(Exception, match=message):
        read_in_order(spark, path, STRING_TYPES | {"id": "bigint"})


def test_rejects_files_with_mismatched_headers(spark, tmp_path, splitting):
    write(tmp_path / "a.csv", "id,b,c\n" + '1,"x\ny",3\n' * 100)
    write(tmp_path / "b.csv", "id,c,b\n1,2,3\n")
    with pytest.raises(Exception, match="another header"):
        read_in_order(spark, tmp_path)


@pytest.mark.parametrize("text", ["", "\n\r\n"])
def test_rejects_file_without_header(spark, tmp_path, text):
    with pytest.raises(ValueError, match="no header"):
        read_csv_table(spark, str(write(tmp_path / "t.csv", text)))


def test_supports_mixed_line_endings(spark, tmp_path, splitting):
    text = "id,b,c\r\n" + '1,2,3\n4,5,6\r\n\r\n7,8,"9\r"\n' * 60
    assert read_in_order(spark, write(tmp_path / "t.csv", text)) == get_padded_rows(
        read_records(text)
    )


def test_detects_swapped_columns_when_header_has_blank_name(spark, tmp_path, splitting):
    write(tmp_path / "a.csv", ",price,freight,n\n" + '1,2,3,"x\ny"\n' * 100)
    write(tmp_path / "b.csv", ",freight,price,n\n1,3,2,x\n")
    with pytest.raises(Exception, match="b.csv has another header"):
        read_in_order(spark, tmp_path)


def test_headers_are_compared_after_normalization(spark, tmp_path, splitting):
    write(tmp_path / "a.csv", "id,b,c\n" + '1,"x\ny",3\n' * 100)
    write(tmp_path / "b.csv", "ID, B,C\n" + "4,5,6\n" * 200)
    assert (
        read_in_order(spark, tmp_path)
        == [("1", "x\ny", "3")] * 100 + [("4", "5", "6")] * 200
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_supports_multiline_header_after_leading_blank_lines(
    spark, tmp_path, splitting, line_end
):
    text = line_end * 1000 + format_csv(
        [["id", "b", "c" + "\n" * 100], ["1", "2", "3"]], line_end
    )
    assert read_in_order(spark, write(tmp_path / "t.csv", text)) == [("1", "2", "3")]


def test_same_named_files_in_subdirectories_are_each_read_once(
    spark, tmp_path, splitting
):
    records = generate_records(EDGE_CASE_FIELDS)
    for day in range(3):
        (tmp_path / f"day={day}").mkdir()
        write(
            tmp_path / f"day={day}" / "part.csv",
            format_csv([HEADER, *records[100 * day : 100 * (day + 1)]]),
        )
    assert read_in_order(spark, tmp_path) == get_padded_rows([HEADER, *records])


def test_only_multiline_records_are_materialized(spark, tmp_path, splitting):
    (tmp_path / "t.csv").mkdir()
    write(tmp_path / "t.csv" / "a.csv", "id,b,c\n" + "1,sound,3\n" * 500)
    write(
        tmp_path / "t.csv" / "b.csv",
        "id,b,c\n" + "1,sound,3\r\n" * 500 + '2,"x\ny",3\n',
    )
    write(tmp_path / "t.csv" / "c.csv", "id,b,c\n1,sound,3\n")
    df = read_csv_table(
        spark, str(tmp_path / "t.csv"), STRING_TYPES, str(tmp_path / "scratch")
    )
    assert df.count() == 1002 and "Scan csv" in get_physical_plan(df)
    assert not any(
        "sound" in str(pq.read_table(path).to_pydict())
        for path in list_data_files(tmp_path / "scratch")
    )
