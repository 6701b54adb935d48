"""Test the scalar functions on all short strings over edge-case alphabets. The malformed text is synthetic."""

import math
from itertools import product

from rowsieve.functions import cells, distances, lines, sql
from rowsieve.plans.shaping import create_small_df
from tests.support import text_model
from tests.support.harness import is_same, collect_rows


def generate_all_strings(alphabet, max_length):
    return [
        "".join(tokens)
        for length in range(max_length + 1)
        for tokens in product(alphabet, repeat=length)
    ]


def evaluate_expressions(spark, texts, *expressions):
    return collect_rows(
        create_small_df(spark, [(text,) for text in texts], "text string").selectExpr(
            "text", *expressions
        )
    )


def test_cell_functions_match_reference_implementation(spark):
    texts = generate_all_strings(
        ["1", "0", ".", "e", "-", "+", " ", "nan", "Inf", "inity", "d"], 4
    )
    texts += [
        None,
        '""',
        "\x0b1\n",
        "1\u00a0",
        "１",
        "0x10",
        "1_000",
        "1e999",
        "-1e-999",
        *cells.NA_TOKENS,
    ]
    expr_fns = (cells.number, cells.is_blank, cells.is_missing, cells.is_na)
    reference_fns = (
        text_model.number,
        text_model.is_blank,
        text_model.is_missing,
        text_model.is_na,
    )
    for text, *actual in evaluate_expressions(
        spark, texts, *(expr_fn("text") for expr_fn in expr_fns)
    ):
        assert is_same(
            actual, [reference_fn(text) for reference_fn in reference_fns]
        ), repr(text)


def test_is_number_rejects_long_digit_string_with_invalid_suffix(spark):
    text = "9" * 300_000 + "x"
    assert evaluate_expressions(spark, [text], cells.is_number("text")) == [
        (text, False)
    ]


def test_number_normalizes_negative_zero(spark):
    [(_, value)] = evaluate_expressions(spark, ["-0.0"], cells.number("text"))
    assert math.copysign(1, value) == 1


def test_is_long_accepts_only_64_bit_integers(spark):
    valid_longs = [
        "+7",
        " 7\t",
        "\x0b7\n",
        "0" * 40 + "7",
        str(2**63 - 1),
        str(-(2**63)),
    ]
    invalid_longs = ["7.0", "7.", "7e0", "", None, "-", str(2**63), str(-(2**63) - 1)]
    assert dict(
        evaluate_expressions(spark, valid_longs + invalid_longs, cells.is_long("text"))
    ) == {text: text in valid_longs for text in valid_longs + invalid_longs}


def test_split_cells_matches_reference_parser(spark):
    texts = [
        None,
        *generate_all_strings(['"', ",", "\t", "a"], 7),
        '"\\","\U0001f600\r"',
        '"' + 'x""' * 20_000 + '"',
        '"",' * 5_000,
    ]
    separators = (lines.COMMA, lines.TAB)
    for text, *actual in evaluate_expressions(
        spark, texts, *(lines.split_cells("text", sql.text(sep)) for sep in separators)
    ):
        assert actual == [text_model.split_line(text, sep) for sep in separators], repr(
            text
        )


def test_sql_literals_round_trip_strings_and_doubles(spark):
    texts = ["", "it's", "\\", "\\u0041", "\\%", "${env:HOME}", "a\nb\0", "\U0001f600"]
    numbers = [0.1, -1e-320, 1.7976931348623157e308, math.inf, -math.inf]
    assert collect_rows(
        spark.range(1).selectExpr(sql.string_array(texts), sql.double_array(numbers))
    ) == [(texts, numbers)]


def test_duplicate_names_get_unique_suffixes():
    assert sql.make_unique_names(["x_A", "x_a", "x_a_2", "id"], taken=["ID"]) == [
        "x_A",
        "x_a_3",
        "x_a_2",
        "id_2",
    ]


def test_distances(spark):
    expressions = (
        distances.squared_euclidean("a", "b"),
        distances.euclidean("a", "b"),
        distances.unrolled_squared_distance(["a[0]", "a[1]"], [-3, 4]),
        distances.reachability_distance("2D", "3D"),
    )
    vectors_df = spark.sql("SELECT array(0D, 0D) AS a, array(-3D, 4D) AS b")
    assert collect_rows(vectors_df.selectExpr(*expressions)) == [(25.0, 5.0, 25.0, 3.0)]
