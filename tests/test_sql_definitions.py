"""Check that each non-approximate job exactly matches the output of its SQL definition."""

import pytest

from earshot.cli import JOBS
from earshot.definitions import has_sql_definition, sql_definition
from tests.awkward import generate_edge_case_tables
from tests.support import rows, run_sql, write_tables

JOBS_WITH_SQL_DEFINITION = [name for name in JOBS if has_sql_definition(name)]


def assert_matches_definition(spark, data_dir: str, name: str) -> None:
    actual = JOBS[name](spark, data_dir).toArrow()
    expected = run_sql(data_dir, sql_definition(name))
    assert actual.column_names == expected.column_names
    assert expected.num_rows > 0
    unexpected = rows(actual) - rows(expected)
    missing = rows(expected) - rows(actual)
    assert (list(unexpected)[:5], list(missing)[:5]) == ([], [])


@pytest.mark.parametrize("name", JOBS_WITH_SQL_DEFINITION)
def test_job_matches_sql_on_edge_case_data(spark, awkward_dir, name):
    assert_matches_definition(spark, awkward_dir, name)


@pytest.mark.parametrize(
    "name",
    [
        "mention_monitor_stream",
        "product_mentions_normalized",
        "post_archive_merge",
        "rule_import",
    ],
)
def test_job_matches_sql_on_sample_data(spark, samples, name):
    assert_matches_definition(spark, str(samples / "sf0.001"), name)


@pytest.mark.parametrize(
    "name",
    [
        "monitor_audit_log",
        "keyword_noise_report",
        "product_mentions_longest",
        "catalogue_import",
    ],
)
@pytest.mark.usefixtures("nothing_broadcast")
def test_job_matches_sql_without_broadcast_joins(spark, awkward_dir, name):
    assert_matches_definition(spark, awkward_dir, name)


@pytest.mark.parametrize(
    "name",
    ["mention_monitor_stream", "threshold_calibration", "product_mentions_backfill"],
)
def test_empty_posts_table_produces_no_rows(spark, tmp_path, name):
    data_dir = write_tables(
        tmp_path, **generate_edge_case_tables(seed=1) | {"posts": []}
    )
    assert not rows(JOBS[name](spark, data_dir))


def test_raw_feed_monitor_matches_monitor_on_parsed_posts(spark, awkward_dir, tmp_path):
    posts = run_sql(awkward_dir, sql_definition("feed_ingest_stream")).to_pylist()
    heartbeats = run_sql(awkward_dir, "SELECT received_at FROM feed_lines").to_pylist()
    parsed_dir = write_tables(
        tmp_path, **generate_edge_case_tables(seed=1) | {"posts": posts + heartbeats}
    )
    expected = rows(run_sql(parsed_dir, sql_definition("mention_monitor_stream")))
    assert rows(JOBS["raw_feed_monitor_stream"](spark, awkward_dir)) == expected


def test_unknown_definition_raises_key_error():
    with pytest.raises(KeyError):
        sql_definition("no_such_job")
