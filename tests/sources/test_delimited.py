"""Tests for delimited text sources and sinks. All malformed input is synthetic."""

import csv
import random

import pytest
from pyspark.errors import PySparkException

from rowsieve.errors import InputError
from rowsieve.plans.shaping import create_small_df
from rowsieve.sources import delimited, tables
from rowsieve.sources.outputs import Outputs
from tests.support.harness import assert_same_rows, collect_rows


@pytest.fixture
def write(tmp_path):
    def write_file(name, text):
        (tmp_path / name).write_bytes(text.encode())
        return str(tmp_path / name)

    return write_file


@pytest.fixture
def tiny_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_header_sets_column_names_and_is_excluded_from_data(spark, write):
    path = write("t.tsv", 'a.b\tA.B\t\n"x\ty"\t""""""\t 1 \na.b\tA.B\t""\n#\t\tq"r\\\n')
    df = delimited.read_delimited(spark, path, id_column="id")
    assert df.columns == ["id", "a.b", "A.B_2", "_3"]
    assert_same_rows(df, [(0, "x\ty", '""', " 1 "), (1, "#", None, 'q"r\\')])


def test_multiline_allows_newlines_in_quoted_fields(spark, write):
    df = delimited.read_delimited(
        spark, write("t.csv", 'a,b\r\n"two\nlines",1\r\n3,4\r\n'), ",", multiline=True
    )
    assert_same_rows(df, [("two\nlines", "1"), ("3", "4")])


def test_multiline_records_are_reassembled_across_splits(spark, tmp_path, tiny_splits):
    rng, path = random.Random(0), tmp_path / "t.csv"
    tokens = ['"', ",", "\n", "\r\n", "é"]
    rows = [
        [str(n), "".join(rng.choices(tokens, k=rng.choice([1, 9, 200])))]
        for n in range(40)
    ]
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(rows)
    df = delimited.read_positional(
        spark, str(path), ",", id_column="id", multiline=True
    )
    assert_same_rows(df, [(index, *row) for index, row in enumerate(rows)])


@pytest.mark.parametrize(
    "text", ['a\n"open\nb\n', 'a\n"open\nb\n"again\n', 'a\n5" pipe\nb\n7" pipe\n']
)
def test_multiline_raises_on_misplaced_quote(spark, write, text):
    with pytest.raises(InputError, match="quote in .*t.tsv"):
        delimited.read_delimited(spark, write("t.tsv", text), multiline=True)


def test_malformed_lines_are_quarantined_without_affecting_valid_rows(
    spark, write, tmp_path, tiny_splits
):
    lines = {n: f"{n}\tx" for n in range(1000)} | {
        10: '10\t"open',
        500: "500",
        700: "700\tx\ty",
    }
    path = write("t.tsv", "\n".join(["a\tb", *lines.values()]))
    output = str(tmp_path / "out")
    df = delimited.read_delimited(spark, path, output=output)
    assert_same_rows(df, [(str(n), "x") for n in lines if n not in (10, 500, 700)])
    assert df.selectExpr("spark_partition_id()").distinct().count() > 10
    rejected_df = Outputs(spark, output).read_table("rejected_lines").drop("path")
    expected = [
        ("broken", '10\t"open', None),
        ("short", None, ["500"]),
        ("long", None, ["700", "x", "y"]),
    ]
    assert_same_rows(rejected_df, expected)


@pytest.mark.parametrize(
    "ids, problem", [("1 2 01", "is on 2 rows"), ("1 x", "'x' is not a whole number")]
)
def test_existing_id_column_must_contain_unique_integers(spark, write, ids, problem):
    with pytest.raises(InputError, match=problem):
        delimited.read_delimited(
            spark, write("t.tsv", "\n".join(["id", *ids.split()])), id_column="id"
        )


@pytest.mark.parametrize("sep", "|^\\")
def test_supports_special_characters_as_delimiters(spark, write, sep):
    df = delimited.read_positional(
        spark, write("t.txt", f'a{sep}b\n"c{sep}"{sep}\n'), sep
    )
    assert_same_rows(df, [("a", "b"), (f"c{sep}", None)])


def test_reads_parquet_directory_as_single_table(spark, tmp_path):
    spark.range(9).write.parquet(str(tmp_path / "parts"))
    assert tables.read_raw(spark, str(tmp_path / "parts"), "wells", "id").count() == 9


def test_row_ids_follow_file_order_across_files_and_splits(
    spark, write, tmp_path, tiny_splits
):
    write("a.tsv", "".join(f"{n}\tx\n" for n in range(100)))
    write("b.tsv", "".join(f"{n}\tx\n" for n in range(100, 400)))
    df = delimited.read_positional(spark, str(tmp_path), id_column="id")
    assert df.columns == ["id", "_1", "_2"]
    assert_same_rows(df, [(n, str(n), "x") for n in range(400)])


def test_header_is_read_from_first_file(spark, write, tmp_path):
    write("part [0].tsv", "a\tb\n0\tx\n")
    write("part [1].tsv", "".join(f"{n}\tx\n" for n in range(1, 50)))
    df = delimited.read_delimited(spark, str(tmp_path))
    assert df.columns == ["a", "b"] and df.count() == 50


def test_read_lines_preserves_line_order_and_file_format(
    spark, write, tmp_path, tiny_splits
):
    write("a.csv", "".join(f"{n}\n" for n in range(150)))
    write("b.txt", '\n"broken\n')
    lines_df, files_df = delimited.read_lines(spark, str(tmp_path))
    assert_same_rows(
        lines_df,
        [(n, 0, str(n)) for n in range(150)] + [(150, 1, ""), (151, 1, '"broken')],
    )
    assert_same_rows(files_df.drop("path"), [(0, "csv"), (1, "tsv")])


def test_schema_is_inferred_from_all_rows(spark, write):
    df = delimited.read_typed(
        spark, write("t.tsv", "a\tb\tc\td\n 1\t1\tnone\tNA\nN/A\t2.0\tNone\t\n")
    )
    assert [dtype for _, dtype in df.dtypes] == ["bigint", "double", "string", "double"]
    assert collect_rows(df) == [(1, 1.0, "none", None), (None, 2.0, None, None)]


def test_read_split_lines_ignores_quoting(spark, write):
    assert collect_rows(
        delimited.read_split_lines(spark, write("t.tsv", '"a\tb"\t\n'))
    ) == [(['"a', 'b"', ""],)]


def test_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng = random.Random(0)
    tokens = [
        '"',
        '""',
        "\t",
        "\n",
        "\r",
        "\r\n",
        "\\",
        " ",
        "#",
        "NULL",
        "é",
        "\0",
        "\ufeff",
        "\x1a",
        "a",
        "b",
    ]
    rows = [
        (n, *("".join(rng.choices(tokens, k=rng.randrange(5))) for _ in "ab"))
        for n in range(5000)
    ]
    df = create_small_df(spark, rows, "id bigint, a string, b string")
    delimited.write_delimited(df, str(tmp_path / "out"))
    assert_same_rows(
        delimited.read_delimited_output(spark, str(tmp_path / "out"), like=df), rows
    )


def test_show_or_write_prints_or_writes_without_overwriting(spark, tmp_path, capsys):
    result_df = spark.sql("SELECT 7 AS id, array(1, 2) AS ids")
    path = str(tmp_path / "out")
    delimited.show_or_write(result_df)
    assert "[1, 2]" in capsys.readouterr().out
    delimited.show_or_write(result_df, path)
    assert collect_rows(delimited.read_delimited(spark, path)) == [("7", "[1,2]")]
    with pytest.raises(PySparkException, match="PATH_ALREADY_EXISTS"):
        delimited.show_or_write(result_df, path)


def test_detects_tab_delimiter_despite_csv_extension(spark, write):
    assert tables.read_raw(
        spark, write("t.csv", "a\tb\n1\t2\n"), "t", "id"
    ).columns == ["id", "a", "b"]


def test_schema_columns_are_resolved_by_name_and_cast(spark, write, tmp_path):
    write("t.csv", "b,id,other\n1e3,7,x\nERR,8,y\n")
    assert_same_rows(
        tables.read_with_schema(spark, str(tmp_path), "t", "id bigint, b double"),
        [(7, 1000.0), (8, None)],
    )
    with pytest.raises(InputError, match="lacks the columns c"):
        tables.read_with_schema(spark, str(tmp_path), "t", "id bigint, c double")


def test_missing_or_empty_input_raises_descriptive_error(spark, write, tmp_path):
    with pytest.raises(InputError, match="wells.parquet"):
        tables.read_raw(spark, str(tmp_path), "wells", "id")
    with pytest.raises(InputError, match="no records"):
        delimited.read_delimited(spark, write("empty.tsv", ""))
