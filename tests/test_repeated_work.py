"""Tests that the monitor and repair jobs avoid redundant work. Posts and products are synthetic."""

from datetime import date

import pytest

from earshot.plans.archive import Archive, EditedArchive
from earshot.plans.backfills import backfill, rematch
from earshot.sinks.monitor_tables import MonitorTables
from earshot.sources import schemas
from earshot.sources.tables import Tables
from earshot.streaming.job import run_together
from earshot.streaming.monitor import MentionMonitor
from tests.support import (
    timestamp_at,
    to_multiset,
    make_df,
    make_heartbeat,
    make_post,
    rows,
    measure_rows_read,
    collect_stage_metrics,
    write_tables,
)

DAY = 86_400
FIRST_DAY = date(2024, 3, 8)

# Scan tests give one table this many rows, so its scan count can be derived from the rows read.
LARGE_ROW_COUNT = 2_000


def write_mentions(spark, output_dir, matches) -> MonitorTables:
    output_tables = MonitorTables(spark, str(output_dir))
    schema = f"{schemas.POSTS}, product_id BIGINT, name STRING"
    output_tables.product_mentions.append_batch(make_df(spark, schema, matches), 0)
    return output_tables


def test_rematch_scans_unaffected_partitions_once(spark, tmp_path):
    unedited = [make_post(i, "milk", product_id=1) for i in range(LARGE_ROW_COUNT)]
    edited = make_post(0, "tea", DAY, product_id=2)
    output_tables = write_mentions(spark, tmp_path / "out", [*unedited, edited])
    data_dir = write_tables(
        tmp_path / "data", product_edits=[(1, 2, timestamp_at(0), "delete")]
    )
    assert (
        measure_rows_read(
            spark, lambda: rematch(output_tables, Archive(spark, data_dir))
        )
        // LARGE_ROW_COUNT
        == 1
    )
    assert rows(output_tables.product_mentions.read(), "product_id") == to_multiset(
        *[1] * LARGE_ROW_COUNT
    )


def test_backfill_applies_catalogue_edits_once(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        posts=[make_post(1, "tea")],
        products=[(i, "Milk") for i in range(LARGE_ROW_COUNT)],
        product_edits=[(1, 7, timestamp_at(0), "upsert", "Tea")],
        alert_rules=[("r", "ProductRule", 0.0, 7)],
    )
    output_tables = MonitorTables(spark, f"{tmp_path}/out")
    archive = EditedArchive(spark, data_dir)
    assert (
        measure_rows_read(spark, lambda: backfill(output_tables, archive, [FIRST_DAY]))
        // LARGE_ROW_COUNT
        == 1
    )
    expected = to_multiset(("ProductMention", 7), ("ProductNotification", 7))
    assert rows(output_tables.records(), "record_type", "product_id") == expected


def test_purge_and_rematch_with_null_and_duplicate_keys(spark, tmp_path, either_join):
    posts = [
        *[make_post(1, "milk tea")] * 2,
        make_post(2, "milk tea"),
        make_post(None, "milk tea", DAY),
    ]
    matches = [
        post | {"product_id": product_id} for post in posts for product_id in (7, None)
    ]
    output_tables = write_mentions(spark, tmp_path / "out", matches)
    edits = [
        *[(1, 7, timestamp_at(0), "upsert", None), (2, 8, None, "upsert", "Tea")] * 2,
        (3, None, timestamp_at(0)),
    ]
    data_dir = write_tables(
        tmp_path / "data", posts=[*posts, make_post(3, None)], product_edits=edits
    )

    for deletions in ([], [(2,), (2,), (None,)], [(2,), (None,)]):
        output_tables.purge(make_df(spark, schemas.POST_DELETIONS, deletions))
    changes_df = rematch(output_tables, Archive(spark, data_dir))
    removed = [(1, 7, "removed"), (None, 7, "removed")]
    added = [(1, 8, "added"), (None, 8, "added")]
    assert rows(changes_df) == to_multiset(*removed, *added)
    expected = to_multiset(
        *((post_id, product_id) for post_id in (1, 1, None) for product_id in (8, None))
    )
    assert (
        rows(output_tables.product_mentions.read(), "post_id", "product_id") == expected
    )


def test_concurrent_steps_reuse_cached_batch(spark, tmp_path, monkeypatch):
    posts = [
        *[make_post(1, "Zenda")] * LARGE_ROW_COUNT,
        make_post(2, None),
        make_post(None, "milk"),
    ]
    tables = Tables(spark, write_tables(tmp_path, posts=posts, products=[(7, "Milk")]))
    scan_counts = []

    def run_and_count_scans(spark, *steps):
        scan_counts.append(
            measure_rows_read(spark, lambda: run_together(spark, *steps))
            // LARGE_ROW_COUNT
        )

    monkeypatch.setattr("earshot.streaming.monitor.run_together", run_and_count_scans)
    monitor = MentionMonitor(tables)
    monitor.process(tables.read("posts"), 0)
    assert scan_counts == [0]
    expected = to_multiset(*[(1, None)] * LARGE_ROW_COUNT, (None, 7))
    assert rows(monitor.stored.records(), "post_id", "product_id") == expected


@pytest.fixture
def one_batch(spark, tmp_path) -> Tables:
    """Create a batch that closes one time bucket, leaves the next open and yields five output rows."""
    data_dir = write_tables(
        tmp_path / "data",
        posts=[
            *[make_post(1, "milk")] * 2,
            make_post(2, None),
            make_post(3, "Zenda"),
            make_post(4, "milk", 6),
        ],
        products=[(7, "Milk"), (8, None)],
        alert_rules=[("r", "ProductRule", float("-inf"), 7)],
    )
    return Tables(spark, data_dir)


def test_replaying_completed_batch_runs_no_stages(spark, one_batch):
    first_monitor = MentionMonitor(one_batch)
    first_monitor.process(one_batch.read("posts"), 0)
    resumed_monitor = MentionMonitor(one_batch, folder=first_monitor.folder)
    assert (
        len(
            collect_stage_metrics(
                spark, lambda: resumed_monitor.process(one_batch.read("posts"), 0)
            )
        )
        == 0
    )

    resumed_monitor.process(make_df(spark, schemas.POSTS, [make_heartbeat(10)]), 1)
    assert rows(
        resumed_monitor.notifications.read(), "percentage_exceeded"
    ) == to_multiset(0.0, -50.0)
    assert (
        resumed_monitor.stored.records().count()
        == resumed_monitor.audit_log.read().count()
        == 6
    )


@pytest.mark.parametrize("step", ["append_batch", "_finish_last_batch"])
def test_replay_completes_interrupted_audit_log_write(one_batch, monkeypatch, step):
    def fail(*_):
        raise OSError("made-up failure")

    failing_monitor = MentionMonitor(one_batch)
    monkeypatch.setattr(failing_monitor.audit_log, step, fail)
    with pytest.raises(OSError):
        failing_monitor.process(one_batch.read("posts"), 0)
    resumed_monitor = MentionMonitor(one_batch, folder=failing_monitor.folder)
    resumed_monitor.process(one_batch.read("posts"), 0)
    assert (
        resumed_monitor.stored.records().count()
        == resumed_monitor.audit_log.read().count()
        == 5
    )


def test_new_run_counts_replayed_batch_without_writing_duplicates(spark, one_batch):
    first_monitor = MentionMonitor(one_batch)
    first_monitor.process(one_batch.read("posts"), 0)
    new_monitor = MentionMonitor(one_batch, folder=first_monitor.folder, run="fresh")
    new_monitor.process(one_batch.read("posts"), 0)
    new_monitor.process(make_df(spark, schemas.POSTS, [make_heartbeat(10)]), 1)
    assert rows(new_monitor.notifications.read(), "percentage_exceeded") == to_multiset(
        0.0, -50.0
    )
    assert new_monitor.stored.records().count() == 6
