import pytest

from earshot.cli import JOBS, main
from earshot.config import DEFAULT_CONFIG, MonitorConfig
from earshot.operators.keywords import KeywordOptions
from earshot.sources import schemas
from tests.support import (
    add_file,
    timestamp_at,
    to_multiset,
    make_post,
    rows,
    write_tables,
)


def config_file(tmp_path, text: str) -> str:
    path = tmp_path / "monitor.toml"
    path.write_text(text)
    return str(path)


def test_packaged_config_matches_defaults():
    assert DEFAULT_CONFIG == MonitorConfig(("Zenda", "Zenda Go"))


def test_config_file_overrides_only_specified_keys(tmp_path):
    path = config_file(tmp_path, 'brand_terms = ["Orla"]\n[keywords]\nclean = true')
    expected = MonitorConfig(("Orla",), keywords=KeywordOptions(clean=True))
    assert MonitorConfig.load(path) == expected


@pytest.mark.parametrize(
    "text",
    [
        "",
        'brand_terms = "Orla"',
        'brand_terms = ["Orla"]\nbucket_seconds = 7',
        'brand_terms = ["Orla"]\nbucket_secs = 5',
    ],
)
def test_invalid_config_is_rejected(tmp_path, text):
    with pytest.raises(ValueError):
        MonitorConfig.load(config_file(tmp_path, text))


def test_every_job_is_listed_with_a_summary(capsys):
    main(["jobs"])
    summaries = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert summaries.keys() == JOBS.keys()


def test_run_passes_parameters_and_saves_the_result(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", posts=[make_post(1, "Orla"), make_post(2, "Orla", 86_400)]
    )
    command = [
        "run",
        "brand_mentions_backfill",
        "--data",
        data_dir,
        "--save",
        f"{tmp_path}/out",
    ]
    main([*command, "--set", 'terms=["Orla"]', "--set", "days=[2024-03-09]"])
    assert rows(spark.read.parquet(f"{tmp_path}/out"), "post_id") == to_multiset(2)


def test_run_rejects_unknown_parameter(tmp_path):
    with pytest.raises(SystemExit, match="tpo"):
        main(["run", "top_products_hourly", "--data", str(tmp_path), "--set", "tpo=3"])


def test_monitor_processes_json_inbox_with_custom_config(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "posts.json").write_text(
        '{"post_id": 1, "text": "at Orla", "lang": "en", "received_at": "2024-03-08T12:00:01Z"}\n'
        '{"post_id": 2, "text": "Zenda", "lang": "en", "received_at": "2024-03-08T12:01:00Z"}\n'
    )
    config_text = 'brand_terms = ["Orla"]\nbrand_anywhere = true\nbucket_seconds = 60'
    options = {
        "--data": write_tables(
            tmp_path / "data", alert_rules=[("r", "BrandRule", 0.0)]
        ),
        "--config": config_file(tmp_path, config_text),
        "--inbox": f"{tmp_path}/inbox",
        "--format": "json",
        "--output": f"{tmp_path}/out",
    }
    main(["monitor", "--once", *(f"{name}={value}" for name, value in options.items())])
    assert rows(
        spark.read.parquet(f"{tmp_path}/out/brand_mentions"), "post_id"
    ) == to_multiset(1)
    assert rows(
        spark.read.parquet(f"{tmp_path}/out/notifications"), "moment"
    ) == to_multiset(timestamp_at(60))


def test_monitor_matches_raw_feed_against_stored_catalogue(spark, tmp_path):
    # Synthetic feed lines: one valid post and one truncated payload.
    payloads = ['{"id": 5, "text": "milk or tea", "lang": "en"}', '{"id": 6, "te']
    add_file(
        tmp_path / "inbox",
        schemas.FEED_LINES,
        [(1, timestamp_at(9), line) for line in payloads],
    )
    edits = [
        (1, 1, timestamp_at(0), "delete"),
        (2, 2, timestamp_at(0), "upsert", "Tea"),
    ]
    data_dir = write_tables(
        tmp_path / "data", products=[(1, "Milk")], product_edits=edits
    )
    upsert_args = [
        "--set",
        f'output_dir="{tmp_path}/stores"',
        "--set",
        f"compact_before={timestamp_at(1)}",
    ]
    main(["run", "catalogue_upsert", "--data", data_dir, *upsert_args])
    path_args = [
        f"--{name}={tmp_path}/{name}" for name in ("data", "inbox", "stores", "output")
    ]
    main(["monitor", "--once", "--raw", *path_args])
    mentions_df = spark.read.parquet(f"{tmp_path}/output/product_mentions")
    assert rows(mentions_df, "post_id", "product_name") == to_multiset((5, "Tea"))
