"""Tests for table sinks under retries, interrupted writes and compaction."""

import random
from collections import Counter
from unittest import mock

import pytest

from revspine import filesystem, workspace
from revspine.operators.frames import from_rows
from revspine.sinks.keyed import KeyedTable
from revspine.sinks.tables import AppendTable, SnapshotTable
from tests.support import collect_sorted_rows, stopped_at_write

KEY_VALUE_SCHEMA = "key string, value int"


@pytest.mark.parametrize("kind", [SnapshotTable, AppendTable])
def test_reading_missing_table_raises_file_not_found(spark, tmp_path, kind):
    with pytest.raises(FileNotFoundError):
        kind(spark, str(tmp_path / "missing")).read()


def test_append_is_atomic_and_idempotent_per_label(spark, tmp_path):
    AppendTable(spark, str(tmp_path)).append(spark.range(1), "first")
    with stopped_at_write(1):
        AppendTable(spark, str(tmp_path)).append(spark.range(1, 2), "second")
    table = AppendTable(spark, str(tmp_path))
    assert collect_sorted_rows(table.read()) == [(0,)]

    for label in ("second", "second", "first"):
        table.append(spark.range(1, 2), label)
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]
    assert (
        collect_sorted_rows(table.before("second")),
        collect_sorted_rows(table.appended("second")),
    ) == ([(0,)], [(1,)])


def test_append_compaction_does_not_drop_or_duplicate_rows(spark, tmp_path):
    for batch_id in range(6):
        table = AppendTable(spark, str(tmp_path), appends_per_pack=2)
        for _ in range(2):
            table.append(spark.range(batch_id, batch_id + 1), str(batch_id))
        assert collect_sorted_rows(table.before(str(batch_id))) == [
            (prior_id,) for prior_id in range(batch_id)
        ]
    assert collect_sorted_rows(table.read()) == [(batch_id,) for batch_id in range(6)]
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 4


def test_keyed_table_matches_in_memory_model_across_updates_and_compactions(
    spark, tmp_path
):
    rng = random.Random(3)
    keys = ["a", "b", "c", "", None]

    def generate_rows(count):
        return [(rng.choice(keys), rng.randrange(3)) for _ in range(count)]

    expected = generate_rows(8)
    KeyedTable(spark, str(tmp_path), "key").replace(
        from_rows(spark, expected, KEY_VALUE_SCHEMA), "start"
    )
    snapshots = {}
    for step in range(7):
        table = KeyedTable(spark, str(tmp_path), "key", updates_per_compaction=3)
        snapshots[table.latest().number] = expected
        inserts = deletes = generate_rows(2)
        if step % 2:
            deletes = generate_rows(1)
            table.amend(
                from_rows(spark, deletes, KEY_VALUE_SCHEMA),
                from_rows(spark, inserts, KEY_VALUE_SCHEMA),
                str(step),
            )
        else:
            table.upsert(from_rows(spark, inserts, KEY_VALUE_SCHEMA), str(step))
        expected = [row for row in expected if row[0] not in dict(deletes)] + inserts
        assert Counter(collect_sorted_rows(table.read())) == Counter(expected)

    assert (
        len(
            {
                path.rpartition("/")[0]
                for path in table.read_with_replaced().inputFiles()
            }
        )
        == 3
    )
    for version, rows in snapshots.items():
        replayed_counts = Counter(rows)
        for key, value, sign in collect_sorted_rows(table.changes_since(version)):
            replayed_counts[key, value] += sign
        assert replayed_counts == Counter(expected)


def test_scratch_tables_are_written_under_configured_checkpoint_dir(spark):
    files = workspace.materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_scratch_cleans_up_intermediate_files_on_failure_but_keeps_result(spark):
    with pytest.raises(InterruptedError), workspace.Scratch(
        spark, "numbers"
    ) as scratch:
        intermediate_df = scratch.store(spark.range(3))
        result_df = scratch.result(intermediate_df.filter("id > 0"))
        raise InterruptedError
    assert collect_sorted_rows(result_df) == [(1,), (2,)]
    assert not any(
        filesystem.exists(spark, path) for path in intermediate_df.inputFiles()
    )


def test_shared_root_raises_on_cluster_without_checkpoint_dir():
    session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_root(session)
