"""Edge-case tests for the row, missing-value, cleaning and encoding operators."""

import pytest

from rowsieve.errors import TooLargeError
from rowsieve.operators import encoding, gaps, points, rows
from rowsieve.plans.shaping import create_small_df
from tests.support.harness import assert_same_rows, make_points_df, collect_rows


def make_df_from_columns(spark, **columns):
    schema = ", ".join(["id bigint", *(f"`{name}` string" for name in columns)])
    return create_small_df(
        spark,
        [(id_, *values) for id_, values in enumerate(zip(*columns.values()))],
        schema,
    )


@pytest.fixture
def gappy(spark):
    return make_df_from_columns(
        spark, a=[None, "", '""', "NaN", "N/A", " ", "0"], b=["x"] * 7
    )


@pytest.fixture
def borderline(spark):
    return make_df_from_columns(
        spark,
        a_tenth=["", "nan"] + ["1"] * 18,
        sparse=["", "nan", None] + ["1"] * 17,
        ten_texts=list("abcdefghij") * 2,
        eleven_texts=list("abcdefghijk") + ["a"] * 9,
        mixed=["x", "2"] + ["1"] * 18,
    )


@pytest.mark.parametrize(
    "meaning, ids", [("blank", [0, 1, 2]), ("missing", [0, 1, 3]), ("na", [0, 1, 3, 4])]
)
def test_operators_respect_each_missing_value_definition(gappy, meaning, ids):
    assert_same_rows(
        gaps.flag_missing(gappy, meaning),
        [(id_, id_ in ids, False) for id_ in range(7)],
    )
    assert_same_rows(
        gaps.filter_rows_with_missing(gappy, meaning=meaning).select("id"),
        [(id_,) for id_ in ids],
    )
    present_counts = gaps.count_present_cells(gappy, meaning).select("id", "n_present")
    assert_same_rows(present_counts, [(id_, 2 - (id_ in ids)) for id_ in range(7)])
    expected_filled = [
        (id_, "?" if id_ in ids else a, b) for id_, a, b in collect_rows(gappy)
    ]
    assert_same_rows(gaps.fill_missing(gappy, "?", meaning), expected_filled)


def test_drops_rows_with_blank_key(gappy):
    assert collect_rows(rows.count_rows(rows.drop_blank_key_rows(gappy))) == [(5,)]


def test_drops_only_rows_that_exactly_match_header(spark):
    df = make_df_from_columns(spark, a=["a", "a", "A", "a"], b=["b", None, "b", "b"])
    assert_same_rows(rows.drop_header_rows(df), [(1, "a", None), (2, "A", "b")])


def test_wide_table_columns_can_be_renamed_after_dropping_header_rows(spark):
    wide_df = rows.drop_header_rows(
        spark.range(3).selectExpr(*(f"string(id + {n}) AS c{n}" for n in range(300)))
    )
    assert (
        wide_df.toDF(*(name.upper() + "x" for name in wide_df.columns))
        .checkpoint()
        .count()
        == 3
    )


def test_row_ids_and_preview(spark):
    df = make_df_from_columns(spark, name=["c", "a", "b"])
    assert_same_rows(
        rows.with_row_id(df, ["name"], "place"), [(0, "c", 2), (1, "a", 0), (2, "b", 1)]
    )
    assert_same_rows(
        rows.with_row_id(df, name="place"), [(0, "c", 0), (1, "a", 1), (2, "b", 2)]
    )
    assert collect_rows(rows.preview(df, "name", 2)) == [(1, "a"), (2, "b")]


def test_ranking_can_ignore_floating_point_noise(spark):
    scores = create_small_df(
        spark,
        [(1, 1.0), (2, 1.0 + 1e-12), (3, float("inf")), (4, None)],
        "id bigint, score double",
    )
    assert collect_rows(rows.top_outliers(scores, "score", 2).select("id")) == [
        (3,),
        (2,),
    ]
    assert collect_rows(
        rows.top_outliers(scores, "score", 2, decimals=6).select("id")
    ) == [(3,), (1,)]


def test_one_hot_encoding_is_case_sensitive(spark):
    encoded = encoding.one_hot_encode(
        make_df_from_columns(spark, c=["a", "A", "a.b", None]), ["c"]
    )
    assert encoded.columns == ["id", "c_", "c_A", "c_a_2", "c_a.b"]
    assert collect_rows(encoded) == [
        (0, 0, 0, 1, 0),
        (1, 0, 1, 0, 0),
        (2, 0, 0, 0, 1),
        (3, 1, 0, 0, 0),
    ]


def test_encodes_binary_columns_as_one_flag_and_drops_constant_columns(spark):
    df = make_df_from_columns(
        spark, two=["y", "x", "y"], constant=["k"] * 3, three=["p", None, "q"]
    )
    assert collect_rows(encoding.binary_encode(df.select("id", "two"), "two")) == [
        (0, 0),
        (1, 1),
        (2, 0),
    ]
    encoded = encoding.encode_strings(
        df.selectExpr("*", "IF(id = 0, double('inf'), 5) AS size"), "id"
    )
    assert encoded.columns == ["id", "size", "bintwo", "three", "threep", "threeq"]
    assert collect_rows(encoded) == [
        (0, 0.0, 0, 0, 1, 0),
        (1, 5.0, 1, 1, 0, 0),
        (2, 5.0, 0, 0, 0, 1),
    ]
    with pytest.raises(TooLargeError):
        encoding.binary_encode(df, "three")


def test_one_hot_encoding_handles_high_cardinality(spark):
    categories = [f"{n:04}" for n in range(2100)]
    encoded = encoding.one_hot_encode(make_df_from_columns(spark, c=categories), ["c"])
    assert encoded.columns == ["id", *(f"c_{category}" for category in categories)]
    assert_same_rows(
        encoded.select("id", "c_0000", "c_2099"),
        [(n, n == 0, n == 2099) for n in range(2100)],
    )


def test_drops_zero_vectors_and_standardizes_constant_features(spark):
    df = make_points_df(spark, {1: [0, -0.0], 2: [0, 4]})
    assert collect_rows(points.drop_zero_rows(df)) == [(2, [0.0, 4.0])]
    assert_same_rows(
        points.standardize(make_points_df(spark, {1: [0.1, 0], 2: [0.1, 4]})),
        [(1, [0, 0]), (2, [0, 2])],
    )
