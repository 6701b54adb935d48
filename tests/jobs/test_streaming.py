"""Test streaming jobs on shuffled micro-batches, with a restart from the checkpoint that replays one batch."""

import datetime as dt
import math
import random
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from rowsieve.sources.outputs import Outputs
from rowsieve.streaming import outliers, quality
from tests.support import geometry_model as geometry
from tests.support.harness import assert_same_rows, is_same
from tests.support.text_model import (
    TableModel,
    column_class,
    parse_portal_files,
    is_blank,
    is_missing,
    distinct_non_numeric_values,
    split_line,
)


def run_with_restart(portal, job, stream_table, tmp_path, *static_tables):
    """Stream two thirds of a table, simulate a crash before the last batch commits, then restart with the rest."""
    table = portal.table(stream_table)
    source = portal.copy(tmp_path / "in", *static_tables)
    parts = np.array_split(random.Random(1).sample(range(len(table)), len(table)), 3)
    input_dir = source.folder / f"{stream_table}.parquet"
    input_dir.mkdir()
    for part_no in (0, 1):
        pq.write_table(
            table.take(parts[part_no]), input_dir / f"part-{part_no}.parquet"
        )
    source.run(job, files_per_batch=1, output=str(tmp_path / "out"))
    for commit_file in ("1", ".1.crc"):
        (tmp_path / "out/checkpoint/commits" / commit_file).unlink()
    pq.write_table(table.take(parts[2]), input_dir / "part-2.parquet")
    return source.run(job, files_per_batch=1, output=str(tmp_path / "out"))


def put_messages(portal):
    return {
        message["msg_id"]: message
        for message in portal.rows("crash_feed")
        if message["change_kind"] == "put"
    }


def dated_filings(portal):
    times = {row["well_id"]: row["filed_at"] for row in portal.rows("new_wells")}
    return {
        id_: vector
        for id_, vector in geometry.complete_points(portal, "new_wells").items()
        if times[id_]
    }, times


@pytest.mark.also_large
def test_blank_counts_per_file_and_column(portal, tmp_path):
    columns = defaultdict(dict)
    for file_id, file in parse_portal_files(portal).items():
        for line_id, line in file.lines.items():
            for col_no, cell in enumerate(split_line(line, file.sep) or [], start=1):
                columns[file_id, col_no][line_id] = cell
    blank_ids = {
        key: [line_id for line_id, cell in cells.items() if is_blank(cell)]
        for key, cells in columns.items()
    }
    expected = [
        (*key, len(columns[key]), len(ids), min(ids, default=None))
        for key, ids in blank_ids.items()
    ]
    actual = run_with_restart(
        portal,
        quality.stream_file_blank_counts,
        "export_lines",
        tmp_path,
        "export_files",
    )
    assert_same_rows(actual, expected)


def test_incomplete_messages_are_appended_exactly_once(portal, tmp_path):
    columns = TableModel.of_table(portal, "crashes").names
    expected = [
        (msg_id, message["row_id"], blank_columns)
        for msg_id, message in put_messages(portal).items()
        if (blank_columns := [name for name in columns if is_blank(message[name])])
    ]
    assert_same_rows(
        run_with_restart(portal, quality.stream_null_rows, "crash_feed", tmp_path),
        expected,
    )
    portal.check(quality.stream_null_rows, expected)


def test_late_messages_are_aggregated_by_event_date(portal, tmp_path):
    messages_by_day, expected = defaultdict(list), []
    for message in put_messages(portal).values():
        if message["edited_at"]:
            messages_by_day[message["edited_at"].date()].append(message)
    for name in TableModel.of_table(portal, "crashes").names:
        for day, messages in messages_by_day.items():
            n_missing = sum(is_missing(message[name]) for message in messages)
            expected.append(
                (day, name, len(messages), n_missing, 10 * n_missing > len(messages))
            )
    assert_same_rows(
        run_with_restart(
            portal, quality.stream_daily_missing_rates, "crash_feed", tmp_path
        ),
        expected,
    )


def test_reports_values_unseen_during_fit(portal, tmp_path):
    unseen = defaultdict(list)
    messages = put_messages(portal)
    for _, name, cells in TableModel.of_table(portal, "crashes").columns():
        kind = column_class(cells)
        levels = {cell or "" for cell in cells}
        for msg_id, message in messages.items():
            value = message[name] or ""
            if (kind == "numeric" and distinct_non_numeric_values([value])) or (
                kind == "categorical" and value not in levels
            ):
                unseen[name, value, kind].append(msg_id)
    actual = run_with_restart(
        portal, quality.stream_unseen_categories, "crash_feed", tmp_path, "crashes"
    )
    assert_same_rows(
        actual, [(*key, len(ids), min(ids)) for key, ids in unseen.items()]
    )


def test_alerts_when_kdistance_exceeds_threshold(portal, tmp_path):
    new_points, reference_points = (
        geometry.complete_points(portal, table) for table in ("new_wells", "wells")
    )
    threshold = sorted(geometry.kdists(reference_points, 5).values())[
        math.ceil(95 * len(reference_points) / 100) - 1
    ]
    kdists = {
        id_: knn[4][1]
        for id_, knn in geometry.k_nearest_neighbors(
            new_points, reference_points, 5
        ).items()
    }
    actual = run_with_restart(
        portal, outliers.stream_kdistance_alerts, "new_wells", tmp_path, "wells"
    )
    assert_same_rows(
        actual,
        [(id_, kdist, threshold) for id_, kdist in kdists.items() if kdist > threshold],
    )

    quarantine_df = (
        Outputs(portal.spark, str(tmp_path / "out"))
        .append_table("set_aside", "well_id bigint")
        .read()
    )
    incomplete_ids = {
        row["well_id"] for row in portal.rows("new_wells")
    } - new_points.keys()
    assert sorted(row.well_id for row in quarantine_df.collect()) == sorted(
        incomplete_ids
    )


def test_weekly_rankings(portal, tmp_path):
    (points, times), dists_by_week = dated_filings(portal), defaultdict(dict)
    assignments = geometry.assign_to_centers(
        points, geometry.complete_points(portal, "well_centers")
    )
    for id_, (_, dist) in assignments.items():
        dists_by_week[times[id_].date() - dt.timedelta(days=times[id_].weekday())][
            id_
        ] = dist
    expected = [
        (week, rank, id_, *assignments[id_])
        for week, dists in dists_by_week.items()
        for rank, id_, _ in geometry.rank_top_scores(dists, 20)
    ]
    actual = run_with_restart(
        portal,
        outliers.stream_weekly_center_outliers,
        "new_wells",
        tmp_path,
        "well_centers",
    )
    assert_same_rows(actual, expected)


def test_later_filings_retract_earlier_outliers(portal, tmp_path):
    points, times = dated_filings(portal)
    neighbor_counts = {
        id_: sum(
            abs(times[id_] - times[neighbor_id]) <= dt.timedelta(hours=168)
            for neighbor_id in neighbor_ids
        )
        for id_, neighbor_ids in geometry.ids_within_radius(
            points, points, 1000
        ).items()
    }
    actual = run_with_restart(
        portal, outliers.stream_window_outliers, "new_wells", tmp_path
    )
    assert_same_rows(
        actual, [(id_, count) for id_, count in neighbor_counts.items() if count < 3]
    )


def test_centers_are_running_means(portal, tmp_path):
    points, initial_centers = (
        geometry.complete_points(portal, table)
        for table in ("new_wells", "well_centers")
    )
    actual = run_with_restart(
        portal, outliers.stream_kmeans_update, "new_wells", tmp_path, "well_centers"
    )
    ids, centers, counts = zip(*sorted(actual))
    assert list(ids) == list(initial_centers) and sum(counts) == len(points)
    assert is_same(
        np.average(centers, axis=0, weights=counts).tolist(),
        np.mean(list(points.values()), axis=0).tolist(),
    )
    assert all(
        center == initial_centers[id_] for id_, center, count in actual if count == 0
    )
    assert geometry.kmeans_cost(points, centers) <= 1.25 * geometry.kmeans_cost(
        points, initial_centers
    )


def test_single_batch_matches_one_lloyd_iteration(portal):
    points, centers = (
        geometry.complete_points(portal, table)
        for table in ("new_wells", "well_centers")
    )
    assert_same_rows(
        [row[:2] for row in portal.run(outliers.stream_kmeans_update)],
        geometry.lloyd_step(points, centers).items(),
    )
