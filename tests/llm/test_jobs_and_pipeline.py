"""Tests for the jobs (SQL parity, empty tables) and the pipeline (injected test documents)."""

import re
from concurrent.futures import ThreadPoolExecutor
from itertools import cycle
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, row_multiset
from tieout.jobs.registry import discover_jobs
from tieout.llm import jobs
from tieout.llm.cross_checks import corpus_sql

TABLES = ("documents", "labels", "pages", "benchmark")
ALL_JOBS = discover_jobs(jobs).values()


def copy_corpus(source_dir, target_dir, transform):
    for name in TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        pq.write_table(transform(name, table), target_dir / f"{name}.parquet")
    return str(target_dir)


@pytest.mark.parametrize("name", ["near_duplicates", "benchmark_overlap"])
def test_job_matches_reference_sql(spark, sample_dir, name):
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(corpus_sql(name)).to_arrow_table()
    assert any(expected.columns[-1].to_pylist())
    assert_same_rows(getattr(jobs, name)(spark, sample_dir), expected)


@pytest.mark.parametrize("job", [jobs.url_verdicts, jobs.secret_findings])
def test_url_and_secret_plans_have_no_python_udfs_or_cross_joins(
    spark, sample_dir, job, capsys
):
    job(spark, sample_dir).explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_masking_changes_token_counts_only_for_documents_with_secrets(
    spark, sample_root, count_tokens
):
    sf_dir = str(sample_root / "sf0.01")
    texts = dict(
        row_multiset(
            pq.read_table(f"{sf_dir}/documents.parquet"), ["doc_id", "text"]
        ).keys()
    )
    findings = jobs.secret_findings(spark, sf_dir).collect()
    ids_with_secrets = {row.doc_id for row in findings if row.spans}
    counts = jobs.token_counts(spark, sf_dir).collect()
    assert {row[:2] for row in counts} == {
        (doc_id, count_tokens(texts[doc_id])) for doc_id in texts
    }
    assert (
        {row.doc_id for row in counts if row.n_chars_recounted}
        == ids_with_secrets
        != set()
    )
    assert {
        row.doc_id for row in counts if row.n_tokens_masked != row.n_tokens
    } <= ids_with_secrets


def test_near_duplicates_from_different_sources_are_packed_separately(
    spark, tmp_path, count_tokens
):
    text = generate_text(Random(1), 60)
    unrelated_text = generate_text(Random(2), 60)
    ids = [1, 2, 2, None, 3, 4, 5]
    texts = [
        text,
        f"{text} more",
        f"{text} more",
        f"{text} again",
        unrelated_text,
        " ",
        " ",
    ]
    table = pa.table({"doc_id": ids, "source": list("abcdefg"), "text": texts})
    pq.write_table(table, tmp_path / "documents.parquet")

    rows = jobs.packed_sequences(spark, str(tmp_path)).orderBy("source").collect()
    assert [(row.doc_id, row.n_tokens) for row in rows] == list(
        zip(ids, map(count_tokens, texts))
    )
    sequence_ids = [row.sequence_id for row in rows]
    assert len(set(sequence_ids[:4])) == len(set(sequence_ids)) == 4
    assert sequence_ids[5] != sequence_ids[6]


@pytest.mark.parametrize("n_rows", [0, 3])
def test_handles_empty_tables_and_all_null_columns(spark, sample_dir, tmp_path, n_rows):
    def truncate_and_nullify(name, table):
        nulls = {
            field.name: pa.nulls(n_rows, field.type) for field in list(table.schema)[1:]
        }
        return pa.table({table.column_names[0]: table[0][:n_rows], **nulls})

    sf_dir = copy_corpus(sample_dir, tmp_path, truncate_and_nullify)
    with ThreadPoolExecutor(4) as pool:
        results = pool.map(
            lambda job: job(spark, sf_dir), [corpus_pipeline.run, *ALL_JOBS]
        )
        assert [len(df.collect()) for df in results] == [n_rows] * 10


def test_pipeline_applies_every_stage(spark, sample_root, tmp_path, count_tokens):
    source_dir = sample_root / "sf0.01"
    benchmark_texts = pq.read_table(source_dir / "benchmark.parquet")[
        "text"
    ].to_pylist()
    # Reversing the word order gives prose-like text that no longer matches the benchmark.
    clean = [" ".join(" ".join(benchmark_texts[n::5]).split()[::-1]) for n in range(5)]
    # The password and the noisy text are synthetic. The noise mimics text labelled as low quality.
    injected_texts = {
        5000: clean[0],
        5001: clean[0],
        5002: f"{clean[0]} and then some.",
        5003: " ".join(
            word + symbol * 3 for word, symbol in zip(clean[1].split(), cycle("$%&*#"))
        ),
        5004: f"{clean[2]}\n{benchmark_texts[7]}",
        5005: f"{clean[3]} password=hunter2hunter2hunter2 ",
        5006: clean[4],
    }
    injected_table = pa.table(
        {"doc_id": list(injected_texts), "text": list(injected_texts.values())}
    )

    def inject_documents(name, table):
        parts = [table, injected_table] if name == "documents" else [table]
        return pa.concat_tables(parts, promote_options="default")

    packed_df = corpus_pipeline.run(
        spark, copy_corpus(source_dir, tmp_path, inject_documents)
    )
    assert dict(
        packed_df.where("doc_id >= 5000").groupBy("doc_id").sum("n_tokens").collect()
    ) == {
        5000: count_tokens(clean[0]),
        5005: count_tokens(f"{clean[3]} password=[REDACTED] "),
        5006: count_tokens(clean[4]),
    }


def test_stages_handle_edge_case_rows_and_preserve_schema(spark, sample_dir):
    docs = create_documents_df(spark, EDGE_CASE_ROWS).selectExpr(
        "*", "string(null) AS source", "0L AS n_chars"
    )
    docs = with_conflicting_columns(
        docs, "score", "component_id", "spans", "row", "a.b"
    )
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    ids = row_multiset(docs, ["doc_id"])
    dropped_ids = {}
    for name, stage in filter_stages:
        output_df = stage(spark, docs, sample_dir)
        assert output_df.dtypes == docs.dtypes
        dropped_ids[name] = ids - row_multiset(output_df, ["doc_id"])
    assert dropped_ids["ngram_jaccard_join"] == {(9005,): 1, (9008,): 1}
    assert (
        not dropped_ids["benchmark_decontamination"] and not dropped_ids["secret_scans"]
    )
    assert (
        row_multiset(pack_stage(spark, docs, sample_dir), ["doc_id"]).keys()
        == ids.keys()
    )
