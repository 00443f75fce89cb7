"""Test the jobs and pipeline on sample tables and on synthetic tables with known cases."""

import random
import zlib
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from earshot.llm import definitions, jobs
from earshot.llm.__main__ import main
from earshot.llm.bpe import ID_TYPE
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, with_clashing_columns
from tests.support import add_file, to_multiset, collect_as_dict, rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


@pytest.fixture(scope="module")
def sample_dir(samples) -> str:
    return str(samples / "sf0.01")


def table(data_dir: str, name: str):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pandas().set_index("doc_id")


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.substring_dedup, definitions.SUBSTRING_DEDUP_SQL),
        (jobs.exact_dedup, definitions.EXACT_DEDUP_SQL),
    ],
    ids=["substring", "exact"],
)
def test_dedup_matches_reference_sql(spark, sample_dir, job, statement):
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = pa.table(connection.sql(statement))
    result = job(spark, sample_dir)
    assert (result.columns, rows(result)) == (expected.column_names, rows(expected))


def test_digests_match_library_tokenizer_output(spark, sample_dir, library_tokenizer):
    texts = table(sample_dir, "documents").text
    token_ids = texts.map(
        lambda text: library_tokenizer.encode(text, add_special_tokens=False).ids
    )
    for row in jobs.bpe_round_trip(spark, sample_dir).collect():
        assert row.n_tokens == len(token_ids[row.doc_id])
        assert (
            row.ids_sha256
            == sha256(np.array(token_ids[row.doc_id], ID_TYPE)).hexdigest()
        )
        assert row.decoded_sha256 == sha256(texts[row.doc_id].encode()).hexdigest()
    pieces = jobs.sequence_packing(spark, sample_dir).toPandas()
    for row in pieces.itertuples():
        piece_tokens = [*token_ids[row.doc_id], jobs.END_OF_DOCUMENT_ID][row.start :][
            : row.length
        ]
        assert row.ids_crc32 == zlib.crc32(np.array(piece_tokens, ID_TYPE))
    assert pieces.length.sum() == token_ids.map(len).sum() + len(token_ids)
    assert pieces.sequence_id.nunique() <= 1.01 * pieces.length.sum() / 1024


def test_exact_duplicates_share_a_simhash_group(spark, sample_dir):
    groups = jobs.simhash_groups(spark, sample_dir).toPandas().set_index("doc_id")
    assert groups.fingerprint.str.fullmatch("[0-9a-f]{16}").all()
    assert (
        groups.groupby(table(sample_dir, "documents").text).component_id.nunique() == 1
    ).all()


@pytest.mark.parametrize(
    ("job", "source", "truth", "answer", "folds", "fold"),
    [
        (jobs.language_id, "documents", "lang", "lang_pred", 3, 1),
        (jobs.toxicity_scores, "labels", "toxic", "predicted", 5, 0),
        (jobs.quality_scores, "labels", "quality", "predicted", 5, 0),
    ],
    ids=["language", "toxicity", "quality"],
)
def test_held_out_recall_per_class(
    spark, samples, job, source, truth, answer, folds, fold
):
    data_dir = str(samples / "sf0.1")
    result = job(spark, data_dir).toPandas().set_index("doc_id")
    assert list(result.held_out) == [
        zlib.crc32(b"%d" % doc_id) % folds == fold for doc_id in result.index
    ]
    assert result.score.between(0, 1).all()
    held_out = result[result.held_out].join(table(data_dir, source)[truth], how="inner")
    assert (held_out[answer] == held_out[truth]).groupby(
        held_out[truth]
    ).mean().min() >= 0.93


def test_held_out_labels_do_not_change_any_score(spark, sample_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    labels = table(sample_dir, "labels")
    labels.loc[[zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in labels.index]] ^= 1
    labels.reset_index().to_parquet(tmp_path / "labels.parquet")
    for job in (jobs.toxicity_scores, jobs.quality_scores):
        assert rows(job(spark, str(tmp_path))) == rows(job(spark, sample_dir))


def test_quality_rules_agree_with_unseen_labels(spark, sample_dir):
    verdicts = jobs.quality_verdicts(spark, sample_dir).toPandas().set_index("doc_id")
    verdicts = verdicts[~verdicts.base_failed].join(
        table(sample_dir, "labels"), how="inner"
    )
    assert (verdicts.kept == verdicts.quality).groupby(
        verdicts.quality
    ).mean().min() >= 0.95


def test_pages_are_labelled_by_doc_id_in_url(spark, tmp_path):
    suffixes = ["", "/", ".html", "?page=2", "#top"]
    pages = [
        (i, f"http://{'bad' if i < 50 else 'good'}.test/en/{i}{suffixes[i % 5]}")
        for i in range(200)
    ]
    add_file(
        tmp_path / "pages.parquet", "page_id bigint, url string", [*pages, (200, None)]
    )
    labels = [(doc_id, int(doc_id >= 50), 0) for doc_id in range(5, 200)]
    add_file(tmp_path / "labels.parquet", LABELS_SCHEMA, labels)
    actual = rows(jobs.url_verdicts(spark, str(tmp_path)), "host", "verdict")
    assert actual == {
        ("bad.test", "block"): 50,
        ("good.test", "allow"): 150,
        ("", "allow"): 1,
    }


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory) -> str:
    rng = random.Random(1)
    data_dir = tmp_path_factory.mktemp("planted")
    texts = [
        generate_text(rng, 80) + " slug worm" * 2 * (doc_id < 30)
        for doc_id in range(120)
    ]
    long_text = generate_text(rng, 50_000)
    passage = generate_text(rng, 60)
    texts += [texts[40].replace(" ", "  "), long_text, long_text + " more"]
    texts += [
        f"{generate_text(rng, 200)} {passage}",
        f"{passage} own ending",
        *EDGE_CASE_TEXTS,
    ]
    records = [
        (doc_id, text, None, "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    add_file(data_dir / "documents.parquet", DOCUMENTS_SCHEMA, [*records, records[50]])
    add_file(
        data_dir / "labels.parquet",
        LABELS_SCHEMA,
        [(doc_id, 1, int(doc_id < 30)) for doc_id in range(10, 100)],
    )
    return str(data_dir)


def test_cli_saves_job_output(spark, planted_dir, tmp_path):
    main(["exact_dedup", "--data", planted_dir, "--save", f"{tmp_path}/out"])
    duplicates = spark.read.parquet(f"{tmp_path}/out").where("not kept")
    assert collect_as_dict(duplicates, "doc_id", "keep_id") == {
        120: 40,
        126: 125,
        128: 127,
    }


def test_each_stage_removes_exactly_the_expected_content(spark, planted_dir, tmp_path):
    pieces = corpus_pipeline.run(spark, planted_dir, str(tmp_path))
    outputs = {
        name: spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES
    }
    ids_by_stage = [rows(jobs.read_table(spark, planted_dir, "documents"), "doc_id")]
    ids_by_stage += [rows(result, "doc_id") for result in outputs.values()]
    removed_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert removed_ids == [
        to_multiset(*range(30)),
        to_multiset(50, 120, 126, 128),
        to_multiset(122, 127),
        to_multiset(),
        to_multiset(),
    ]
    trimmed = outputs["substring_dedup"].where("doc_id = 124")
    assert rows(trimmed) == to_multiset((124, "own ending", None, "web", 10))
    assert collect_as_dict(
        pieces.where("doc_id in (124, 125)"), "doc_id", "length"
    ) == {124: 3, 125: 1}


def test_stages_preserve_columns_with_clashing_names(spark, planted_dir):
    documents = jobs.read_table(spark, planted_dir, "documents").where(
        "doc_id between 60 and 64"
    )
    documents = with_clashing_columns(documents)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, documents, planted_dir)
        assert (result.dtypes, rows(result)) == (documents.dtypes, rows(documents))
    assert corpus_pipeline.pack_sequences(spark, documents, planted_dir).count() == 5


def test_pipeline_handles_empty_input(spark, tmp_path):
    add_file(tmp_path / "documents.parquet", DOCUMENTS_SCHEMA, [])
    add_file(tmp_path / "labels.parquet", LABELS_SCHEMA, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
