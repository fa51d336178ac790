"""Tests for the corpus jobs and pipeline on sample and empty tables."""

import hashlib
import os
import re
import zlib

import pyarrow.parquet as pq
import pytest
import tokenizers

import corpus_pipeline
from tallyflow.llm import jobs
from tallyflow.sources.tables import table_path
from tallyflow.storage import Folder, materialize, get_shared_root
from tests.comparing import collect_sorted_values
from tests.llm.corpus import collect_by_id

# Maps each job to its source table and the expected prefix of its output schema.
EXPECTED_OUTPUTS = {
    jobs.toxicity_scores: (
        "documents",
        "doc_id bigint, held_out boolean, score double, predicted int",
    ),
    jobs.token_digests: (
        "documents",
        "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    ),
    jobs.document_shards: (
        "documents",
        "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int",
    ),
    jobs.source_mix: (
        "documents",
        "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    ),
    jobs.embedding_duplicates: (
        "embeddings",
        "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
    ),
    jobs.text_duplicates: (
        "documents",
        "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean",
    ),
    jobs.repeat_digests: (
        "documents",
        "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
    ),
    jobs.quality_verdicts: (
        "documents",
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, base_failed boolean, kept boolean",
    ),
    jobs.url_verdicts: (
        "pages",
        "page_id bigint, host string, path string, rule string, verdict string",
    ),
}
JVM_ONLY_JOBS = (
    jobs.document_shards,
    jobs.source_mix,
    jobs.quality_verdicts,
    jobs.url_verdicts,
)


@pytest.fixture(scope="module")
def data_dir(sample_dir):
    return sample_dir("sf0.01")


@pytest.fixture(scope="module")
def no_corpus(data_dir, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("no_corpus")
    for name in ("documents", "labels", "embeddings", "pages"):
        pq.write_table(
            pq.read_schema(table_path(data_dir, name)).empty_table(),
            table_path(corpus_dir, name),
        )
    return str(corpus_dir)


@pytest.mark.parametrize("job", EXPECTED_OUTPUTS)
def test_job_returns_one_row_per_input_row(spark, data_dir, no_corpus, ahead, job):
    def check(job):
        table_name, schema_prefix = EXPECTED_OUTPUTS[job]
        result_df = job(spark, data_dir)
        source_df = jobs.read(spark, data_dir, table_name)
        assert ", ".join(map(" ".join, result_df.dtypes)).startswith(schema_prefix)
        assert sorted(
            collect_by_id(result_df, *result_df.columns[1:])
        ) == collect_sorted_values(source_df, source_df.columns[0])
        assert job(spark, no_corpus).collect() == []
        forbidden_operators = "CartesianProduct|NestedLoop" + "|Python|Arrow|Pandas" * (
            job in JVM_ONLY_JOBS
        )
        assert not re.search(
            forbidden_operators,
            result_df._jdf.queryExecution().executedPlan().toString(),
        )

    ahead(check)


def test_toxicity_meets_recall_and_precision_targets_on_held_out_documents(
    spark, sample_dir
):
    data_dir = sample_dir("sf0.1")
    labeled_df = jobs.toxicity_scores(spark, data_dir).join(
        jobs.read(spark, data_dir, "labels"), "doc_id"
    )
    rows = collect_sorted_values(
        labeled_df.where("held_out"), "doc_id", "toxic", "predicted"
    )
    assert all(zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id, _, _ in rows)
    true_positives = sum(toxic and predicted for _, toxic, predicted in rows)
    assert true_positives >= 0.9 * sum(toxic for _, toxic, _ in rows)
    assert true_positives >= 0.97 * sum(predicted for _, _, predicted in rows)


def test_quality_verdicts_agree_with_labels(spark, data_dir):
    labeled_df = jobs.quality_verdicts(spark, data_dir).join(
        jobs.read(spark, data_dir, "labels"), "doc_id"
    )
    rows = collect_sorted_values(labeled_df.where("NOT base_failed"), "quality", "kept")
    assert rows.count((1, False)) <= 0.01 * rows.count((1, True))
    assert rows.count((0, True)) <= 0.2 * rows.count((0, False))


def test_token_digests_match_reference_tokenizer(spark, data_dir):
    tokenizer = tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)
    )

    def compute_digests(text):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        payloads = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        return len(ids), *(
            hashlib.sha256(payload.encode()).hexdigest() for payload in payloads
        )

    texts = collect_by_id(jobs.read(spark, data_dir, "documents"), "text")
    expected = {doc_id: compute_digests(text) for doc_id, text in texts.items()}
    assert (
        collect_by_id(
            jobs.token_digests(spark, data_dir),
            "n_tokens",
            "ids_sha256",
            "decoded_sha256",
        )
        == expected
    )


def test_every_pipeline_stage_transforms_its_input(spark, sample_dir):
    data_dir = sample_dir("sf0.001")
    stage_dfs = [jobs.read(spark, data_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))
    *text_dfs, encoded_df = stage_dfs
    assert all(df.dtypes == stage_dfs[0].dtypes for df in text_dfs)

    raw, filtered, deduped, spans_removed, mixed = (
        collect_sorted_values(df, "doc_id", "text", "n_chars") for df in text_dfs
    )
    assert set(deduped) < set(filtered) < set(raw)
    assert len({text for _, text, _ in deduped}) == len(deduped)
    assert [row[0] for row in spans_removed] == [
        row[0] for row in deduped
    ] and spans_removed != deduped
    assert all(len(text) == n_chars for _, text, n_chars in spans_removed)
    assert set(mixed) < set(spans_removed) and len(set(mixed)) < len(mixed)
    assert collect_sorted_values(encoded_df, "doc_id") == [row[0] for row in mixed]


def test_pipeline_cleans_up_intermediate_tables(spark, sample_dir):
    shared_dir = Folder(spark, get_shared_root(spark))
    existing_paths = set(shared_dir.glob("*"))
    encoded_df = corpus_pipeline.run(spark, sample_dir("sf0.001"))
    assert len(set(shared_dir.glob("*")) - existing_paths) == 1
    assert sum(collect_sorted_values(encoded_df, "n_tokens")) > 0


def test_pipeline_handles_empty_corpus(spark, no_corpus):
    assert corpus_pipeline.run(spark, no_corpus).collect() == []
