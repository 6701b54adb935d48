import pytest

from rowsieve.errors import InputError
from rowsieve.plans.shaping import create_small_df
from rowsieve.sources.outputs import Outputs
from rowsieve.sources.versioned import AppendTable, KeyedTable
from tests.support.harness import assert_same_rows

SCHEMA = "key bigint, value string"


def test_append_compaction_does_not_drop_or_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(AppendTable, "PARTS_PER_MERGE", 3)
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    for version in (*range(13), 12):
        table.write(create_small_df(spark, [(version, "x")], SCHEMA), version=version)
    assert_same_rows(table.read(), [(version, "x") for version in range(13)])
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) == 3


def test_interrupted_write_preserves_previous_version(spark, tmp_path):
    outputs = Outputs(spark, str(tmp_path))
    with pytest.raises(InputError):
        outputs.read_table("t")
    outputs.write_table("t", spark.range(3))
    with pytest.raises(RuntimeError), outputs.folder("t").publish() as path:
        spark.range(9).write.parquet(path)
        raise RuntimeError("stopped")
    assert outputs.read_table("t").count() == 3
    outputs.write_table("t", spark.range(5))
    assert outputs.read_table("t").count() == 5


def test_upserts_and_deletes_survive_compaction_and_replay(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "MAX_CHANGES", 2)
    table, expected = KeyedTable(spark, str(tmp_path), ["key"], SCHEMA), {}
    assert table.read().count() == 0
    batches = [
        {1: "a", 2: "a", 9: None},
        {2: "b", 3: "b"},
        {1: None, 3: "c"},
        {1: "d", 2: None},
        {},
    ]
    for version, changes in enumerate(batches):
        table.write(
            create_small_df(spark, list(changes.items()), SCHEMA),
            deleted="value IS NULL",
        )
        table.write(create_small_df(spark, [(1, "replayed")], SCHEMA), version=version)
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert_same_rows(
            KeyedTable(spark, str(tmp_path), ["key"]).read(), expected.items()
        )
    assert_same_rows(table.read(before=2), [(1, "a"), (2, "b"), (3, "b")])
    assert len(list(tmp_path.glob("*-full-*"))) == 2


def test_append_is_idempotent_on_replay(spark, tmp_path):
    table = Outputs(spark, str(tmp_path)).append_table("t", "id bigint")
    assert table.read().count() == 0
    for version in (0, 1, 1):
        table.write(spark.range(version, version + 1), version=version)
    assert_same_rows(table.read(), [(0,), (1,)])
