import re
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from rowsieve.jobs import profiles
from tests.support.harness import assert_same_rows
from tests.support.text_model import (
    TableModel,
    column_class,
    file_columns,
    parse_portal_files,
    finite,
    is_blank,
    is_missing,
    is_na,
    distinct_non_numeric_values,
    number,
)


def test_null_profile(portal):
    expected = []
    for *column, cells in file_columns(portal):
        counts = [
            sum(map(predicate, cells)) for predicate in (is_blank, is_missing, is_na)
        ]
        expected.append((*column, len(cells), *counts, counts[1] / max(len(cells), 1)))
    portal.check(profiles.column_null_profile, expected)


def test_inferred_types(portal):
    expected = []
    for *column, cells in file_columns(portal):
        values = [cell for cell in cells if not is_na(cell)]
        is_long = [
            re.fullmatch(r"\s*[+-]?\d+\s*", value, re.ASCII)
            and -(2**63) <= int(value) < 2**63
            for value in values
        ]
        dtype = (
            "string"
            if distinct_non_numeric_values(values)
            else "long" if values and all(is_long) else "double"
        )
        expected.append((*column, len(cells) - len(values), len(values), dtype))
    portal.check(profiles.infer_column_types, expected)


def test_column_classes(portal):
    expected = [
        (
            *column,
            len(cells),
            sum(map(is_missing, cells)),
            len(distinct_non_numeric_values(cells)),
            column_class(cells),
        )
        for *column, cells in file_columns(portal)
    ]
    portal.check(profiles.classify_columns, expected)


def test_cardinality_counts_all_na_tokens_as_one(portal):
    expected = []
    for *column, cells in file_columns(portal):
        n_distinct = len({"" if is_na(cell) else cell for cell in cells})
        expected.append(
            (
                *column,
                n_distinct,
                ["no_rows", "constant", "binary", "many"][min(n_distinct, 3)],
            )
        )
    portal.check(profiles.column_cardinality, expected)


def test_approx_cardinality_is_within_tolerance(portal):
    actual = {
        row[:2]: row[2:] for row in portal.run(profiles.approx_column_cardinality)
    }
    for file_id, col_no, _, cells in file_columns(portal):
        values = [cell for cell in cells if cell]
        n_values, estimate = actual.pop((file_id, col_no))
        assert n_values == len(values)
        assert abs(estimate - len(set(values))) <= 0.03 * len(set(values))
    assert not actual


@pytest.mark.also_large
def test_non_numeric_values_in_mostly_numeric_columns(portal):
    expected = []
    for file_id, file in parse_portal_files(portal).items():
        for col_no, _, cells in file.columns():
            if 10 * sum(number(cell) is not None for cell in cells) >= 9 * sum(
                map(bool, cells)
            ):
                line_ids = list(file.rows)
                expected += [
                    (
                        file_id,
                        col_no,
                        value,
                        cells.count(value),
                        line_ids[cells.index(value)],
                    )
                    for value in distinct_non_numeric_values(cells)
                ]
    portal.check(profiles.stray_text_cells, expected)


def test_placeholder_words_and_numbers(portal):
    expected = []
    for file_id, col_no, _, cells in file_columns(portal):
        counts = Counter(
            cell.strip(" ").lower() for cell in cells if cell and cell.isascii()
        )
        placeholders = [
            (word, "word", counts[word])
            for word in '|""|-|?|n/a|na|nan|none|null|unknown'.split("|")
            if word in counts
        ]
        ranked = Counter(
            value for value in map(finite, cells) if value is not None
        ).most_common()
        if (
            len(ranked) > 10
            and ranked[0][0] in (0, -1, -999, 9999)
            and ranked[0][1] > ranked[1][1]
        ):
            placeholders.append((str(int(ranked[0][0])), "number", ranked[0][1]))
        expected += [
            (file_id, col_no, *placeholder, placeholder[2] / len(cells))
            for placeholder in placeholders
        ]
    portal.check(profiles.placeholder_values, expected)


@pytest.mark.also_large
def test_drift_between_consecutive_exports(portal):
    exports_by_dataset = defaultdict(list)
    for file_id, file in parse_portal_files(portal).items():
        if (
            file.rows
            and file.listing.get("dataset_code") is not None
            and file.listing["exported_at"]
        ):
            classes = {
                name: column_class(cells) for _, name, cells in reversed(file.columns())
            }
            exports_by_dataset[file.listing["dataset_code"]].append(
                (file.listing["exported_at"], file_id, classes)
            )
    expected = [
        (file_id, name, previous_id, old.get(name), new.get(name))
        for exports in exports_by_dataset.values()
        for (_, previous_id, old), (_, file_id, new) in pairwise(sorted(exports))
        for name in old | new
        if old.get(name) != new.get(name)
    ]
    portal.check(profiles.export_profile_drift, expected)


def test_publisher_report(portal):
    stats_by_publisher = defaultdict(list)
    for file in parse_portal_files(portal).values():
        n_null_rows = sum(any(map(is_blank, cells)) for cells in file.rows.values())
        n_sparse = sum(column_class(cells) == "sparse" for *_, cells in file.columns())
        n_other_lines = len(file.lines) - len(file.rows) - bool(file.names)
        stats_by_publisher[file.listing.get("publisher") or ""].append(
            (1, len(file.rows), n_other_lines, n_null_rows, len(file.names), n_sparse)
        )
    totals = {
        publisher: [sum(values) for values in zip(*stats)]
        for publisher, stats in stats_by_publisher.items()
    }
    portal.check(
        profiles.publisher_quality_report,
        [(name, *sums, sums[3] / max(sums[1], 1)) for name, sums in totals.items()],
    )


def test_value_counts(portal):
    expected = [
        (name, value, count, number(value) is not None)
        for _, name, cells in TableModel.of_table(portal, "donations").columns()
        for value, count in Counter(cell or "" for cell in cells).items()
    ]
    portal.check(profiles.column_value_counts, expected)


def test_samples_ten_percent_deterministically(portal, tmp_path):
    rows = TableModel.of_table(portal, "crashes").rows
    sample = portal.run(profiles.sample_rows)
    assert all(rows[row_id] == cells for row_id, *cells in sample)
    assert abs(len({row[0] for row in sample}) - len(rows) / 10) <= len(rows) ** 0.5
    assert_same_rows(
        portal.copy(tmp_path, crashes=portal.table("crashes")[::-1]).run(
            profiles.sample_rows
        ),
        sample,
    )
    assert set(portal.run(profiles.sample_rows, seed=1)) != set(sample)


def test_sampled_classification_counts_missing_values_on_all_rows(portal):
    sample = portal.run(profiles.sample_rows)
    expected = []
    for col_no, name, cells in TableModel.of_table(portal, "crashes").columns():
        n_non_numeric = len(distinct_non_numeric_values(row[col_no] for row in sample))
        sample_class = (
            "text"
            if n_non_numeric > 10
            else "categorical" if n_non_numeric else "numeric"
        )
        expected_class = "sparse" if column_class(cells) == "sparse" else sample_class
        expected.append(
            (
                name,
                sum(map(is_missing, cells)),
                len(sample),
                n_non_numeric,
                expected_class,
            )
        )
    portal.check(profiles.classify_columns_from_sample, expected)
