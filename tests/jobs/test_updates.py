import numpy as np
import pyarrow as pa

from rowsieve.jobs import updates
from rowsieve.operators.refresh import MAX_INCREMENTAL_FRACTION
from rowsieve.sources.datasets import MEASURE_COLUMNS
from rowsieve.sources.outputs import Outputs
from tests.support import geometry_model as geometry
from tests.support.text_model import TableModel, is_blank


def is_valid(message):
    return None not in (message["row_id"], message["edited_at"]) and message[
        "change_kind"
    ] in ("put", "delete")


def merged_crashes(portal):
    model = TableModel.of_table(portal, "crashes")
    records = {row_id: (None, cells) for row_id, cells in model.rows.items()}
    for message in sorted(
        filter(is_valid, portal.rows("crash_feed")),
        key=lambda msg: (msg["edited_at"], msg["msg_id"]),
    ):
        records.pop(message["row_id"], None)
        if message["change_kind"] == "put":
            records[message["row_id"]] = message["msg_id"], [
                message[name] for name in model.names
            ]
    return [
        (row_id, msg_id, sum(map(is_blank, cells)), *cells)
        for row_id, (msg_id, cells) in records.items()
    ]


def assert_idempotent(portal, job, expected, output_dir, table_name):
    """Assert that rerunning the job returns the same result and writes no new table version."""
    for _ in range(2):
        portal.check(job, expected, output=str(output_dir))
        versions = Outputs(portal.spark, str(output_dir)).folder(table_name).versions()
        assert [version.kind for version in versions] == ["full", "changes"]


def test_merge_applies_latest_correction(portal, tmp_path):
    assert_idempotent(
        portal,
        updates.merge_crash_corrections,
        merged_crashes(portal),
        tmp_path,
        "crashes",
    )
    quarantine_df = Outputs(portal.spark, str(tmp_path)).read_table("quarantine")
    invalid_ids = {
        message["msg_id"]
        for message in portal.rows("crash_feed")
        if not is_valid(message)
    }
    assert sorted(row.msg_id for row in quarantine_df.collect()) == sorted(invalid_ids)


def test_merge_handles_out_of_order_corrections(made_up, tmp_path):
    feed = made_up.table("crash_feed").sort_by([("edited_at", "descending")])
    for start in range(0, len(feed), 60):
        batch = made_up.copy(
            tmp_path / f"delivery{start}", "crashes", crash_feed=feed.slice(start, 60)
        )
        merged = batch.run(
            updates.merge_crash_corrections, output=str(tmp_path / "out")
        )
    assert sorted(merged) == sorted(merged_crashes(made_up))


def test_refreshed_scores_equal_a_fresh_run(portal, tmp_path):
    old_kdists = geometry.kdists(geometry.complete_points(portal, "wells"), 20)
    scores = geometry.lof(geometry.updated_well_points(portal), 20)
    expected = [
        (id_, kdist, factor, old_kdists.get(id_))
        for id_, (kdist, _, factor) in scores.items()
    ]
    assert_idempotent(
        portal, updates.refresh_neighbor_scores, expected, tmp_path, "scores"
    )


def test_refreshed_labels_report_what_changed(portal, tmp_path):
    old = geometry.dbscan(geometry.complete_points(portal, "wells"))
    new = geometry.dbscan(geometry.updated_well_points(portal))
    label_pairs = {
        id_: (old.get(id_, (None, None))[:2], new.get(id_, (None, None))[:2])
        for id_ in old | new
    }
    expected = [
        (id_, *before, *after)
        for id_, (before, after) in label_pairs.items()
        if before != after
    ]
    assert_idempotent(
        portal, updates.refresh_dbscan_labels, expected, tmp_path, "labels"
    )


def test_small_feed_is_refreshed_incrementally(made_up, tmp_path):
    def generate_wells(ids, seed):
        points = np.random.default_rng(seed).uniform(
            0, [25_000, 25_000, 1, 1, 1, 1], (len(ids), 6)
        )
        return pa.table({"well_id": ids} | dict(zip(MEASURE_COLUMNS, points.T)))

    base_wells = generate_wells(range(500), seed=0)
    feed = generate_wells([3, 77, 200, 900, 901, 902], seed=1)
    assert len(feed) <= MAX_INCREMENTAL_FRACTION * len(base_wells)
    portal = made_up.copy(tmp_path / "in", wells=base_wells, new_wells=feed)
    test_refreshed_scores_equal_a_fresh_run(portal, tmp_path / "scores")
    test_refreshed_labels_report_what_changed(portal, tmp_path / "labels")
