"""Test the corpus jobs on the sample tables and the pipeline on synthetic documents."""

import hashlib
from pathlib import Path

import duckdb
import pytest

import corpus_pipeline
from flightmart.llm import components, jobs, sql
from flightmart.llm.__main__ import main
from flightmart.runtime import written
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
    split_words,
)
from tests.support import diff_against_sql, final_plan, collect_sorted


@pytest.fixture(scope="module")
def connection(small_sample):
    conn = duckdb.connect()
    for table in ("documents", "embeddings"):
        conn.read_parquet(str(Path(small_sample, f"{table}.parquet"))).create_view(
            table
        )
    return conn


@pytest.fixture(scope="module")
def texts(connection):
    return dict(connection.sql("SELECT doc_id, text FROM documents").fetchall())


@pytest.mark.parametrize("job", [jobs.substring_dedup, jobs.embedding_near_dedup])
def test_job_matches_reference_sql(spark, small_sample, connection, job):
    query = getattr(sql, job.__name__.upper())
    assert diff_against_sql(connection, job(spark, small_sample).toArrow(), query) == []


def test_bpe_round_trip_is_lossless(spark, small_sample, texts):
    digests = collect_sorted(
        jobs.byte_pair_round_trip(spark, small_sample), "doc_id", "decoded_sha256"
    )
    assert dict(digests) == {
        doc_id: hashlib.sha256(texts[doc_id].encode()).hexdigest() for doc_id in texts
    }


def test_license_scan_flags_exactly_the_documents_with_notices(
    spark, small_sample, texts
):
    licensed_df = jobs.license_scan(spark, small_sample).filter("license IS NOT NULL")
    expected_ids = [
        (doc_id,)
        for doc_id, text in texts.items()
        if "icense" in text or "reserved" in text
    ]
    assert collect_sorted(licensed_df, "doc_id") == sorted(expected_ids) != []


def test_job_runs_from_cli(spark, small_sample, texts, tmp_path):
    output_args = [
        "--result",
        str(tmp_path / "result"),
        "--output-dir",
        str(tmp_path / "shards"),
    ]
    main(["hash_sharding", "--source", small_sample, *output_args])
    assert (
        dict(collect_sorted(spark.read.parquet(output_args[3]), "doc_id", "text"))
        == texts
    )
    assert spark.read.parquet(output_args[1]).count() == len(texts)


def test_stages_filter_and_deduplicate_while_preserving_clean_documents(spark):
    clean = {n: generate_text(n, 100 + 20 * n) for n in range(40)}
    passage = generate_text(99, 60)
    low_quality = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, generate_text(50, 200).upper(), "spam and eggs " * 50],
            100,
        )
    )
    duplicates = {200: clean[1], 201: clean[39].replace("\n", "  ") + " more"}
    overlapping = {n: f"{generate_text(n, 80)}\n{passage}" for n in (300, 301)}
    rows = [
        *(clean | low_quality | duplicates | overlapping | {302: passage}).items(),
        (0, clean[0]),
    ]
    docs = with_clashing_columns(
        documents(spark, rows), "kept", "n_words", "n_removed", "ids"
    )
    expected_dtypes, results = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = written(stage(spark, docs, ""))
        assert docs.dtypes == expected_dtypes
        results.append(
            collect_sorted(docs.filter("n_chars = length(text)"), "doc_id", "text")
        )

    after_quality_filter, after_near_dedup, after_substring_dedup = results
    assert dict(after_quality_filter) == clean | duplicates | overlapping | {
        302: passage
    }
    assert after_near_dedup == list((clean | overlapping | {302: passage}).items())
    assert after_substring_dedup[:40] == list(clean.items())
    assert [split_words(text) for _, text in after_substring_dedup[40:]] == [
        split_words(generate_text(n, 80)) for n in overlapping
    ]
    chunks_df = corpus_pipeline.pack_sequences(spark, docs, "")
    assert collect_sorted(chunks_df.filter("piece = 0"), "doc_id") == [
        (doc_id,) for doc_id, _ in after_substring_dedup
    ]


def test_near_dedup_does_not_broadcast_signature_joins(spark, monkeypatch):
    plan_lines = []

    def capture_plan_and_write(df):
        plan_lines.extend(final_plan(df).splitlines())
        return written(df)

    monkeypatch.setattr(components, "written", capture_plan_and_write)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    docs = documents(session, [(n, generate_text(n // 2, 100)) for n in range(20)])
    deduplicated_df = corpus_pipeline.keep_one_of_each_group(session, docs, "")
    assert collect_sorted(deduplicated_df, "doc_id") == [(n,) for n in range(0, 20, 2)]
    joins = [line for line in plan_lines if "Join" in line and "signature" in line]
    assert joins
    assert not any("Broadcast" in line for line in joins)


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
