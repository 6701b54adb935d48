"""Test every job and pipeline stage on edge-case and empty tables. The texts and the token are fake test data."""

import os
from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from rowsieve import cli
from rowsieve.llm import jobs
from rowsieve.llm.__main__ import JOBS
from rowsieve.llm.statements import DUPLICATE_GROUPS_SQL
from tests.llm.corpus import FAKE_SECRET_TOKEN, TextGenerator, write_corpus
from tests.support.harness import assert_same_rows

REPORT_SCHEMAS = {
    jobs.near_duplicate_report: "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean",
    jobs.license_report: "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
    "base_labels string, labels string, score double",
    jobs.quality_rule_report: "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, "
    "n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean",
    jobs.language_report: "doc_id bigint, held_out boolean, lang_pred string, score double",
    jobs.secret_report: "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, "
    "spans string",
    jobs.page_texts: "page_id bigint, url string, text string, n_chars bigint",
    jobs.toxicity_report: "doc_id bigint, held_out boolean, score double, predicted int",
    jobs.contamination_report: "doc_id bigint, contaminated boolean, containment double",
    jobs.quality_sample: "doc_id bigint, n_ngrams bigint, log_weight double, priority double, selected boolean",
    jobs.source_mix_report: "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
}
CONFLICTING_COLUMNS = dict.fromkeys(
    "id doc row size score kept label toxic host matches spans redacted weight target copy n_words a.b".split(),
    "extra",
)
TOXIC, COPY, NEAR_COPY, LEAK, SECRET, NULL, EMPTY, LONG = range(0, 150, 4), *range(
    200, 207
)


@pytest.fixture(scope="module")
def odd_folder(tmp_path_factory):
    generator = TextGenerator()
    texts = {
        i: (
            generator.insulting(generator.prose(60))
            if i in TOXIC
            else generator.prose(150)
        )
        for i in range(150)
    }
    benchmark_text = generator.prose(25)
    texts |= {
        COPY: texts[1],
        NEAR_COPY: generator.edited(texts[2], 1),
        LEAK: f"{generator.prose(200)} {benchmark_text}",
        SECRET: f"{generator.prose(50)} token={FAKE_SECRET_TOKEN}",
        NULL: None,
        EMPTY: "",
        LONG: generator.prose(100_000),
        None: generator.prose(40),
    }
    rows = [
        (doc_id, text, [None, "north"][n % 2], [None, "a", "b"][n % 3])
        for n, (doc_id, text) in enumerate(texts.items())
    ]
    labels = [
        (doc_id, doc_id % 2, int(doc_id in TOXIC)) for doc_id in range(150)
    ] * 2 + [(None, 1, 1), (NULL, None, None)]
    pages = [
        (doc_id, None, text and f"<p>{text}") for doc_id, text, *_ in [*rows, rows[3]]
    ]
    items = [(None, benchmark_text), (1, None)]
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        [*rows, rows[3]],
        labels,
        items,
        pages,
        **CONFLICTING_COLUMNS,
    )


@pytest.fixture(scope="module")
def empty_folder(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty"), [])


@pytest.mark.parametrize("report", REPORT_SCHEMAS)
def test_report_returns_one_row_per_edge_case_input_row(spark, odd_folder, report):
    result_df = report(spark, odd_folder)
    assert ", ".join(map(" ".join, result_df.dtypes)).startswith(REPORT_SCHEMAS[report])
    assert Counter(row[0] for row in result_df.collect()) == Counter(
        [*range(150), *range(200, 207), None, 3]
    )


@pytest.mark.parametrize("job", [*REPORT_SCHEMAS, corpus_pipeline.run])
def test_empty_input_returns_empty_result(spark, empty_folder, job):
    assert job(spark, empty_folder).collect() == []


def test_cli_exposes_every_report(spark, odd_folder, capsys):
    assert set(JOBS.values()) == set(REPORT_SCHEMAS)
    assert cli.main(["secret_report", odd_folder, "--show", "200"], JOBS) == 0
    assert "assign:" in capsys.readouterr().out


def test_duplicate_groups_match_reference_sql(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        assert_same_rows(
            jobs.near_duplicate_report(spark, data_dir),
            connection.sql(DUPLICATE_GROUPS_SQL).fetchall(),
        )


def test_each_stage_changes_only_expected_rows(spark, odd_folder, tmp_path):
    docs_df = jobs.read_table(spark, odd_folder, "documents")
    dropped, added = {}, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, odd_folder).write.parquet(str(tmp_path / name))
        input_df = docs_df
        docs_df = spark.read.parquet(str(tmp_path / name))
        assert docs_df.dtypes == input_df.dtypes
        before, after = Counter(input_df.collect()), Counter(docs_df.collect())
        dropped[name], added[name] = sorted(row.doc_id for row in before - after), list(
            after - before
        )
    assert list(dropped.values()) == [
        list(TOXIC),
        [3, COPY, NEAR_COPY],
        [LEAK],
        [SECRET],
    ]
    (redacted_row,) = sum(added.values(), [])
    assert redacted_row.text.endswith(
        " token=[REDACTED]"
    ) and redacted_row.n_chars == len(redacted_row.text)

    mixed_df = corpus_pipeline.run(spark, odd_folder)
    assert mixed_df.columns == [*docs_df.columns, "copy_2"]
    copy_counts = Counter(row[:-1] for row in mixed_df.collect())
    assert copy_counts.keys() <= after.keys() and max(copy_counts.values()) == 2
