"""Tests for job entry points: delimited text input, the CLI, reruns and inputs with too few rows."""

import csv

import pytest

from rowsieve import cli
from rowsieve.errors import InputError, TooFewRowsError
from rowsieve.jobs import dbscan, features, ingestion, kdistance, lof, updates
from rowsieve.sources.delimited import read_delimited
from rowsieve.sources.outputs import Outputs
from rowsieve.sources.tables import MULTILINE_SETTING, SEPARATOR_SETTING
from rowsieve.streaming import outliers
from tests.support.harness import assert_same_rows, collect_rows


@pytest.fixture(autouse=True)
def default_text_settings_afterwards(spark):
    yield
    spark.conf.unset(MULTILINE_SETTING)
    spark.conf.unset(SEPARATOR_SETTING)


def write_text(path, rows, header=None):
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.writer(
            file, delimiter="," if path.suffix == ".csv" else "\t", lineterminator="\n"
        )
        writer.writerows(([header] if header else []) + rows)
    return str(path)


@pytest.mark.parametrize(
    "job, table, suffix",
    [
        (kdistance.kdistance_outliers, "valuations", "tsv"),
        (lof.lof_outliers_with_self, "crashes", "tsv"),
        (features.encode_typed_strings, "exam_results", "tsv"),
        (ingestion.load_typed_valuations, "valuations", "csv"),
        (dbscan.dbscan_outliers, "wells", "tsv"),
    ],
)
def test_delimited_input_gives_same_result_as_parquet(
    made_up, tmp_path, job, table, suffix
):
    header = made_up.table(table).column_names
    rows = [list(row.values()) for row in made_up.rows(table)]
    path = write_text(
        tmp_path / f"export.{suffix}", rows[:50] + [header] + rows[50:], header
    )
    made_up.spark.conf.set(MULTILINE_SETTING, table == "crashes")
    assert_same_rows(job(made_up.spark, path), made_up.run(job))


def test_job_quarantines_malformed_lines(spark, tmp_path):
    (tmp_path / "t.tsv").write_text(
        "".join(['x\ty\n1\t"open\n', *(f"{n * n}\t0\n" for n in range(30)), "short\n"])
    )
    top_df = kdistance.kdistance_outliers(
        spark, str(tmp_path / "t.tsv"), n=1, output=str(tmp_path / "out")
    )
    assert top_df.first().row_id == 29
    assert (
        Outputs(spark, str(tmp_path / "out")).read_table("rejected_lines").count() == 2
    )


def test_text_without_header_or_ids_gets_positional_row_ids(made_up, tmp_path):
    reads = [list(row.values()) for row in made_up.rows("meter_reads")]
    path = write_text(tmp_path / "reads.txt", [cells for _, *cells in reads])
    actual = collect_rows(
        kdistance.distinct_row_kdistance_outliers(made_up.spark, path)
    )
    made_up.check(
        kdistance.distinct_row_kdistance_outliers,
        [(rank, reads[index][0], *rest) for rank, index, *rest in actual],
    )


def test_dbscan_accepts_arbitrary_numeric_text_file(spark, tmp_path):
    path = write_text(
        tmp_path / "t.tsv",
        [[0, 0], [0, 1], ["x", "y"], [1, 0], ["ERR", 1], [9, 9]],
        ["x", "y"],
    )
    assert collect_rows(dbscan.dbscan_outliers(spark, path, eps=2, measures=[])) == [
        (4, 9.0, 9.0)
    ]


def test_folder_ingestion_is_idempotent(spark, tmp_path):
    folder = tmp_path / "files"
    output = str(tmp_path / "out")
    folder.mkdir()
    (folder / "a.csv").write_text('x,y\n"1,5",\nshort\n')
    (folder / "b.tsv").write_text('\nname\n"open\nname\nBo\n')
    for _ in range(2):
        assert_same_rows(
            ingestion.ingest_delimited_files(spark, str(folder), output=output),
            [(1, 0, 0, ["1,5", ""]), (7, 1, 0, ["Bo"])],
        )
    assert Outputs(spark, output).read_table("quarantine").count() == 2
    assert collect_rows(ingestion.find_null_rows(spark, str(folder / "a.csv"))) == [
        (0, 1, 2, 1)
    ]


def test_combined_part_files_are_valid_detector_input(spark, tmp_path):
    folder = tmp_path / "any name"
    output = str(tmp_path / "out")
    folder.mkdir()
    (folder / "jan.csv").write_text('key,x\n7,0\n8,"open\n9,1\n')
    (folder / "may.tsv").write_text("x\tnote\tkey\n2\tfine\t5\n99\tfar\t6\n")
    ingestion.combine_part_files(spark, str(folder), output=output)
    assert [
        row.reason for row in Outputs(spark, output).read_table("quarantine").collect()
    ] == ["broken"]
    labels = dbscan.density_labels_for_any_file(
        spark, f"{output}/table", eps=1, id_column="key", measures=["x"]
    )
    assert_same_rows(
        labels,
        [
            (5, 0, "border", 9),
            (6, 0, "noise", None),
            (7, 0, "border", 9),
            (9, 0, "core", 9),
        ],
    )


def test_density_labels_infer_schema_and_validate_named_columns(spark, tmp_path):
    path = write_text(
        tmp_path / "t.tsv", [[1, "a"], [1, "b"], [2, "c"], ["inf", "d"]], ["x", "note"]
    )
    expected = [
        (0, 0, "core", 0),
        (1, 0, "core", 0),
        (2, 0, "core", 0),
        (3, 0, "incomplete", None),
    ]
    assert_same_rows(dbscan.density_labels_for_any_file(spark, path), expected)
    for options in (
        {"id_column": "x"},
        {"id_column": "absent"},
        {"measures": ["absent"]},
    ):
        with pytest.raises(InputError, match="must identify|columns absent"):
            dbscan.density_labels_for_any_file(spark, path, **options)


def test_valuations_with_missing_columns_raise_input_error(spark, tmp_path):
    with pytest.raises(InputError, match="condo_units"):
        ingestion.load_typed_valuations(
            spark, write_text(tmp_path / "t.tsv", [["x"]], ["condo_address"])
        )


@pytest.mark.parametrize(
    "job, table, needed",
    [
        (kdistance.kdistance_outliers, "valuations", 6),
        (kdistance.kdistance_outliers_with_self, "donations", 25),
        (kdistance.standardized_kdistance_outliers, "valuations", 6),
        (kdistance.explain_outliers, "valuations", 6),
        (kdistance.approx_kdistance_outliers, "meter_reads", 201),
        (lof.lof_outliers, "valuations", 21),
        (lof.lof_outliers_with_self, "crashes", 25),
        (lof.lof_over_k_range, "wells", 25),
        (lof.lof_score_new_rows, "wells", 21),
        (lof.embedding_outliers, "embeddings", 21),
        (updates.refresh_neighbor_scores, "wells", 21),
        (outliers.stream_kdistance_alerts, "wells", 6),
    ],
)
def test_too_few_rows_error_reports_required_count(
    made_up, tmp_path, job, table, needed
):
    small_dataset = made_up.copy(
        tmp_path,
        "new_wells",
        "well_centers",
        **{table: made_up.table(table).slice(0, 5)},
    )
    with pytest.raises(TooFewRowsError, match=f"at least {needed} usable rows"):
        small_dataset.run(job)


def test_cli_passes_options_and_saves_result(made_up, tmp_path):
    save_path = str(tmp_path / "saved")
    assert (
        cli.main(
            [
                "kdistance_scores",
                str(made_up.folder),
                "--ks",
                "1",
                "3",
                "--save",
                save_path,
            ]
        )
        == 0
    )
    assert read_delimited(made_up.spark, save_path).columns == [
        "well_id",
        "kdist_1",
        "kdist_3",
    ]


def test_saved_part_files_are_valid_input_for_another_job(spark, tmp_path):
    (tmp_path / "t.txt").write_text(
        "key;x\n" + "".join(f"{10 + n};{x}\n" for n, x in enumerate([0, 1, 2, 3, 50]))
    )
    scores = str(tmp_path / "scores")
    labels = str(tmp_path / "labels")
    col_args = ["--id-column", "key", "--measures"]
    input_args = [str(tmp_path / "t.txt"), "--sep", ";"]
    assert (
        cli.main(
            ["kdistance_scores", *input_args, *col_args, "--ks", "1", "--save", scores]
        )
        == 0
    )
    assert (
        cli.main(["dbscan_labels", scores, *col_args, "--eps", "1", "--save", labels])
        == 0
    )
    expected = [(str(key), "core", "10", "4") for key in range(10, 14)] + [
        ("14", "noise", "-1", "1")
    ]
    assert_same_rows(read_delimited(spark, labels), expected)


def test_cli_reports_invalid_input_without_traceback(spark, tmp_path, capsys):
    assert cli.main(["lof_outliers", str(tmp_path)]) == 1
    assert "valuations.parquet" in capsys.readouterr().err
