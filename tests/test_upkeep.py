"""Integration tests for the monitor and its repair, retention and export jobs on shared tables."""

import json
from collections import Counter
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from earshot import plans, streaming
from earshot.definitions import sql_definition
from earshot.filesystem import FileSystem
from earshot.sinks.daily import DailyTable
from earshot.sinks.monitor_tables import MonitorTables
from earshot.sinks.tables import PartitionedTable
from earshot.sources import schemas
from tests.awkward import generate_edge_case_tables
from tests.support import (
    add_rows,
    timestamp_at,
    to_multiset,
    make_df,
    make_post,
    rows,
    run_sql,
    write_tables,
)

DAY = 86_400
FIRST_DAY = date(2024, 3, 8)
SECOND_DAY = date(2024, 3, 9)
TIMESTAMPED_SCHEMA = "item BIGINT, received_at TIMESTAMP"


def data_files(directory) -> list[Path]:
    return sorted(Path(directory).rglob("part-*"))


def read_texts_on_disk(directory) -> set[str]:
    """Return distinct post texts from all Parquet files under `directory`, including hidden ones."""
    tables = (
        pq.read_table(file)
        for file in data_files(directory)
        if file.suffix == ".parquet"
    )
    records = (record for table in tables for record in table.to_pylist())
    return {record.get("description") or record.get("text") for record in records} - {
        None
    }


def fail(*_, **__):
    raise OSError("made-up failure")


def test_append_batch_is_idempotent_across_crash_and_compaction(
    spark, tmp_path, monkeypatch
):
    table = DailyTable(spark, str(tmp_path), TIMESTAMPED_SCHEMA)
    batches = [
        [(1, timestamp_at(0))],
        [],
        [(2, timestamp_at(1))],
        [(3, timestamp_at(2)), (3, timestamp_at(2)), (4, timestamp_at(DAY))],
    ]
    for batch_id, batch in enumerate(batches[:3]):
        table.append_batch(make_df(spark, TIMESTAMPED_SCHEMA, batch), batch_id)
    assert len(data_files(tmp_path)) == 2
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(table, "_finish_last_batch", fail)
        table.append_batch(make_df(spark, TIMESTAMPED_SCHEMA, batches[3]), 3)

    table = DailyTable(spark, str(tmp_path), TIMESTAMPED_SCHEMA)
    table.compact()
    table.append_batch(make_df(spark, TIMESTAMPED_SCHEMA, batches[3]), 3)
    assert rows(table.read(), "item") == to_multiset(1, 2, 3, 3, 4)
    assert table.days() == [FIRST_DAY, SECOND_DAY]
    compacted_files = data_files(tmp_path)
    table.compact()
    assert len(compacted_files) == 2 and data_files(tmp_path) == compacted_files
    assert FileSystem(spark, str(tmp_path)).names(f"{tmp_path}/_receipts") == ["3"]


def test_deleted_text_is_purged_from_all_files_and_not_reintroduced(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        posts=[
            make_post(1, "ZENDA"),
            make_post(2, "secret milk tea", 9),
            make_post(3, "milk tea", DAY),
        ],
        products=[(1, "Milk")],
        product_edits=[(1, 2, timestamp_at(0), "upsert", "Tea")],
        post_deletions=[
            (1, timestamp_at(5)),
            (2, timestamp_at(5)),
            (4, timestamp_at(5)),
        ],
    )
    options = {"output_dir": f"{tmp_path}/out"}
    streaming.mention_monitor_stream(spark, data_dir, **options)
    assert read_texts_on_disk(tmp_path / "out") == {
        "ZENDA",
        "secret milk tea",
        "milk tea",
    }
    plans.mention_deletion_purge(spark, data_dir, **options)
    assert read_texts_on_disk(tmp_path / "out") == {"milk tea"}

    plans.brand_mentions_backfill(spark, data_dir, **options)
    plans.product_mentions_backfill(spark, data_dir, **options)
    changes_df = plans.mention_rematch_after_edits(spark, data_dir, **options)
    assert rows(changes_df) == to_multiset((3, 2, "added"))
    add_rows(
        data_dir,
        "posts",
        [make_post(4, "deleted milk", DAY + 9), make_post(5, "new milk", DAY + 9)],
    )
    resumed_df = streaming.mention_monitor_stream(spark, data_dir, **options)
    assert rows(resumed_df, "post_id", "product_id") == to_multiset(
        (3, 1), (3, 2), (5, 1)
    )
    assert read_texts_on_disk(tmp_path / "out") == {"milk tea", "new milk"}


def test_table_repairs_are_idempotent(spark, awkward_dir, tmp_path):
    edited_products = run_sql(
        awkward_dir, sql_definition("catalogue_upsert")
    ).to_pylist()
    edited_dir = write_tables(
        tmp_path / "edited",
        **generate_edge_case_tables(seed=1) | {"products": edited_products},
    )
    ((max_received_at,),) = rows(
        run_sql(awkward_dir, "SELECT max(received_at) FROM posts")
    )
    deleted_ids = rows(run_sql(awkward_dir, "SELECT post_id FROM post_deletions"))

    def generate_expected_rows(data_dir: str, second_term: str):
        def run_definition(name: str) -> list[dict]:
            query = sql_definition(name).replace("'zenda go'", f"'{second_term}'")
            return run_sql(data_dir, query).to_pylist()

        for record_type, name in (
            ("BrandMention", "brand_posts"),
            ("ProductMention", "name_matches"),
        ):
            for row in run_definition(name):
                details = row["post_id"], row.get("product_id"), row["text"], None, None
                yield row["received_at"].date(), record_type, row[
                    "created_at"
                ], *details
        for row in run_definition("notifications_backfill"):
            record_type, rate, *rule_ids, bucket_end, product_id = row.values()
            details = None, product_id, None, rule_ids[0] or rule_ids[1], rate
            yield (
                bucket_end - timedelta(seconds=5)
            ).date(), record_type, bucket_end, *details

    def is_recomputed(row: tuple) -> bool:
        return row[0] == max_received_at.date() or row[1] == "ProductMention"

    expected = [
        row
        for row in generate_expected_rows(awkward_dir, "zenda go")
        if not is_recomputed(row)
    ]
    expected += filter(is_recomputed, generate_expected_rows(edited_dir, "zendago"))
    expected = Counter(row for row in expected if (row[3],) not in deleted_ids)
    assert len({row[:2] for row in expected}) == 8
    for _ in range(2):
        repaired_df = streaming.monitor_tables_repair(
            spark, awkward_dir, output_dir=f"{tmp_path}/out"
        )
        assert rows(repaired_df) == expected


def test_interrupted_retention_does_not_double_count_and_monitor_resumes(
    spark, tmp_path, monkeypatch
):
    posts = [
        *[make_post(1, "old milk")] * 2,
        make_post(2, "Zenda", 3_600),
        make_post(3, "milk", DAY),
    ]
    data_dir = write_tables(tmp_path / "data", posts=posts, products=[(7, "Milk")])
    options = {"output_dir": f"{tmp_path}/out"}
    streaming.mention_monitor_stream(spark, data_dir, **options)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(PartitionedTable, "empty", fail)
        MonitorTables(spark, options["output_dir"]).product_mentions.expire(SECOND_DAY)

    expired_counts = ("ProductMention", timestamp_at(0), 7, 0, 2), (
        "BrandMention",
        timestamp_at(3_600),
        None,
        0,
        1,
    )
    retention_df = streaming.monitor_tables_retention(spark, data_dir, **options)
    assert rows(retention_df) == to_multiset(
        *expired_counts, ("ProductMention", timestamp_at(DAY), 7, 1, 0)
    )
    plans.product_mentions_backfill(spark, data_dir, **options)
    assert read_texts_on_disk(tmp_path / "out") == {"milk"}

    add_rows(data_dir, "posts", [make_post(4, "milk", DAY + 60)])
    streaming.mention_monitor_stream(spark, data_dir, **options)
    retention_df = streaming.monitor_tables_retention(spark, data_dir, **options)
    assert rows(retention_df) == to_multiset(
        *expired_counts, ("ProductMention", timestamp_at(DAY), 7, 2, 0)
    )
    assert (
        len(data_files(tmp_path / f"out/product_mentions/arrival_day={SECOND_DAY}"))
        == 1
    )


def test_late_row_in_expired_partition_is_counted_on_next_expiry(spark, tmp_path):
    table = MonitorTables(spark, str(tmp_path)).brand_mentions
    for batch_id in range(2):
        table.append_batch(
            make_df(spark, schemas.POSTS, [make_post(batch_id, "Zenda")]), batch_id
        )
        table.expire(SECOND_DAY + timedelta(days=batch_id))
    assert rows(table.expired_counts()) == to_multiset(
        *[(timestamp_at(0), None, 1)] * 2
    )


def test_document_export_matches_store_schemas_and_is_idempotent(spark, tmp_path):
    text = 'milk "quoted" \\ \t\x01 ñ 😀'
    data_dir = write_tables(
        tmp_path / "data",
        posts=[
            make_post(1, "Zenda", created_at=None),
            *[make_post(2, text, 1.0019)] * 2,
        ],
        products=[(7, "Milk")],
        alert_rules=[("b", "BrandRule", 0.0), ("p", "ProductRule", 0.0, 7)],
    )
    start_ms = int(timestamp_at(0).timestamp()) * 1000
    alert = {"percentageExceeded": 0.0, "moment": {"$date": start_ms + 5_000}}
    mention = {
        "date": {"$date": start_ms + 1_001},
        "description": text,
        "product_id": 7,
    }
    expected = {
        "social_media_brand_data": [{"date": None, "description": "Zenda"}],
        "social_media_product_data": [mention, mention],
        "social_media_notifications": [
            alert | {"_type": "BrandNotification", "brand_rule_id": "b"},
            alert | {"_type": "ProductNotification", "product_rule_id": "p"},
        ],
    }
    for _ in range(2):
        result = streaming.monitor_document_export(
            spark, data_dir, output_dir=f"{tmp_path}/out"
        )
    for collection, documents in expected.items():
        exported_json = "".join(
            file.read_text()
            for file in data_files(tmp_path / "out/export" / collection)
        )
        lines = sorted(exported_json.split("\n")[:-1])
        assert list(map(json.loads, lines)) == documents
        assert rows(
            result.filter(f"collection = '{collection}'"), "document"
        ) == to_multiset(*lines)
    assert rows(result.filter("rule_id = 'p'"), "moment", "product_id") == to_multiset(
        (timestamp_at(5), 7)
    )


def test_current_store_monitor_matches_component_jobs_with_edits(
    spark, awkward_dir, tmp_path
):
    tables = generate_edge_case_tables(seed=1)
    first_bucket = (
        "(SELECT time_bucket(INTERVAL 5 SECOND, min(received_at)) FROM posts)"
    )
    early_edits = run_sql(
        awkward_dir, f"FROM product_edits WHERE edited_at < {first_bucket}"
    ).to_pylist()
    early_dir = write_tables(
        tmp_path / "early", **tables | {"product_edits": early_edits}
    )
    initial_products = run_sql(
        early_dir, sql_definition("catalogue_upsert")
    ).to_pylist()
    start_dir = write_tables(
        tmp_path / "start", **tables | {"products": initial_products}
    )

    def query_definition(data_dir: str, name: str, columns: str) -> Counter:
        return rows(
            run_sql(data_dir, f"SELECT {columns} FROM ({sql_definition(name)})")
        )

    mention_columns = "description, NULL AS rule_id, NULL AS rate"
    expected = query_definition(
        awkward_dir,
        "brand_mentions_stream",
        f"'BrandMention', date, post_id, NULL, {mention_columns}",
    )
    expected += query_definition(
        awkward_dir,
        "product_mentions_live_catalogue_stream",
        f"'ProductMention', date, post_id, product_id, {mention_columns}",
    )
    expected += query_definition(
        start_dir,
        "alerts_live_rules_stream",
        "notification_type, moment, NULL AS post_id, product_id, NULL AS description, "
        "coalesce(brand_rule_id, product_rule_id), percentage_exceeded",
    )
    assert rows(streaming.monitor_current_store_stream(spark, awkward_dir)) == expected


def test_renaming_a_watched_product_changes_its_mentions_but_not_its_alerts(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path / "data",
        posts=[
            make_post(1, "tea", 0),
            make_post(2, "tea rice", 5),
            make_post(3, "tea", 6),
            make_post(4, "rice", 10),
        ],
        products=[(7, "Milk")],
        product_edits=[
            (1, 7, timestamp_at(-1), "upsert", "Tea"),
            (2, 7, timestamp_at(5), "upsert", "Rice"),
            (3, 7, timestamp_at(10), "delete"),
        ],
        alert_rules=[("r", "ProductRule", 1.0, 7)],
    )
    options = {"output_dir": f"{tmp_path}/out"}
    result = streaming.monitor_current_store_stream(spark, data_dir, **options)
    assert rows(result, "post_id", "percentage_exceeded") == to_multiset(
        (1, None), (2, None), (None, 50.0)
    )
    assert not rows(
        plans.catalogue_upsert(spark, write_tables(tmp_path / "none"), **options)
    )
