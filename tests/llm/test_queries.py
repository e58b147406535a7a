"""Integration tests for the reports and the pipeline on the sample corpus."""

import hashlib
import re
import zlib

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallyshire.llm import queries
from tallyshire.llm.corpus import store
from tallyshire.llm.packing import assemble_sequences
from tallyshire.llm.tokens import tokenize_to_pieces
from tests.llm import brute_force
from tests.llm.corpora import make_docs_df, with_conflicting_columns
from tests.support.compare import assert_rows, collect_rows

SECRET_KINDS = ("assign", "access", "hex")
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def read(data_dir, table, *columns):
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def find_secrets_by_regex(text):
    rules = [(ASSIGNMENT_PATTERN, 2, 8), ("AKIA[A-Z0-9]+", 0, 16), ("[0-9a-f]+", 0, 32)]
    return sorted(
        (match.start(), kind, match.end())
        for kind, (pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )


@pytest.fixture(scope="module")
def rows(sample_dir):
    return read(sample_dir, "documents", "doc_id", "text")


@pytest.mark.parametrize(
    ("report", "label", "fold", "folds", "least_accuracy"),
    [
        (queries.toxicity_scores, "toxic", 2, 4, 0.9),
        (queries.quality_scores, "quality", 1, 3, 0.97),
    ],
)
def test_held_out_accuracy(
    spark, sample_dir, rows, report, label, fold, folds, least_accuracy
):
    predictions = {row.doc_id: row for row in report(spark, sample_dir).collect()}
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % folds == fold
    }
    assert {
        doc_id for doc_id, row in predictions.items() if row.held_out
    } == held_out_ids
    labels = [
        row
        for row in read(sample_dir, "labels", "doc_id", label)
        if row[0] in held_out_ids
    ]
    assert sum(
        predictions[doc_id].predicted == value for doc_id, value in labels
    ) >= least_accuracy * len(labels)


def test_repeated_words_report(spark, sample_dir, rows):
    expected = [
        (doc_id, n_words, n_removed, sha256(deduped_text.encode()))
        for doc_id, _, _, n_words, n_removed, deduped_text in brute_force.find_repeated_words(
            rows, 13
        )
    ]
    assert_rows(queries.repeated_words_report(spark, sample_dir), expected)


def test_similar_documents(spark, sample_dir, rows):
    expected = [
        (*row[:2], row[3])
        for row in brute_force.find_jaccard_components(rows, 4, "0.85")
    ]
    assert_rows(
        queries.similar_documents(spark, sample_dir).drop("component_size"), expected
    )


def test_secret_report(spark, sample_dir, rows):
    expected = []
    for doc_id, text in rows:
        findings = find_secrets_by_regex(text)
        spans = ",".join(
            f"{SECRET_KINDS[kind]}:{start}:{end}" for start, kind, end in findings
        )
        counts = (
            sum(kind == target_kind for _, kind, _ in findings)
            for target_kind in range(3)
        )
        expected.append((doc_id, *counts, sha256(spans.encode()), spans))
    assert_rows(
        queries.secret_report(spark, sample_dir).drop("max_log10_guesses"), expected
    )


def test_secret_report_assignment_span_starts_at_key_name(spark, tmp_path):
    # These are fake credentials for testing.
    cases = [
        (f"é token = '{'ab' * 16}'", "assign:2:43,hex:11:43", ""),
        (f"AKIA{'Q' * 12}TOKEN=12345678", "access:0:21,assign:16:30", ""),
        ("secret=aaaaaaaa#k7Vq!x2Lm", "assign:0:15", ",password:7:25"),
        ("token=1234567", "", ""),
        (None, "", ""),
    ]
    docs_df = make_docs_df(spark, [(i, text) for i, (text, _, _) in enumerate(cases)])
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    report_df = queries.secret_report(spark, tmp_path).select(
        "doc_id", "base_sha256", "spans"
    )
    expected = [
        (i, sha256(base_spans.encode()), base_spans + extra_spans)
        for i, (_, base_spans, extra_spans) in enumerate(cases)
    ]
    assert_rows(report_df, expected)


def test_benchmark_leaks(spark, sample_dir, rows):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return {tuple(words[i : i + 6]) for i in range(len(words) - 5)}

    benchmark_items = [item for (item,) in read(sample_dir, "benchmark", "text")]
    benchmark_ngrams = set().union(*map(extract_ngrams, benchmark_items))
    flagged_ids = {
        row[0]
        for row in collect_rows(queries.benchmark_leaks(spark, sample_dir))
        if row[1]
    }
    verbatim_ids = {
        doc_id for doc_id, text in rows if any(item in text for item in benchmark_items)
    }
    assert (
        set()
        < verbatim_ids
        <= flagged_ids
        <= {doc_id for doc_id, text in rows if extract_ngrams(text) & benchmark_ngrams}
    )


def test_nearest_embeddings(spark, sample_dir):
    query_ids = [
        vec_id
        for (vec_id,) in read(sample_dir, "embeddings", "vec_id")
        if vec_id % 20 == 0
    ]
    result_df = queries.nearest_embeddings(spark, sample_dir).select("query_id", "rank")
    assert_rows(
        result_df, [(query_id, rank) for query_id in query_ids for rank in range(1, 21)]
    )


def test_each_pipeline_stage_transforms_previous_stage_output(spark, sample_dir, rows):
    edge_cases_df = spark.createDataFrame(
        [(None, None), (-1, ""), rows[1]], "doc_id bigint, text string"
    )
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet").unionByName(
        edge_cases_df, True
    )
    stage_dfs = [with_conflicting_columns(docs_df)]
    for _, stage in corpus_pipeline.STAGES:
        assert stage_dfs[-1].dtypes == stage_dfs[0].dtypes
        stage_dfs.append(store(stage(spark, stage_dfs[-1], sample_dir)))
    raw, non_toxic, deduped, decontaminated, redacted = (
        collect_rows(df, "doc_id", "text") for df in stage_dfs[:-1]
    )

    labels = dict(read(sample_dir, "labels", "doc_id", "toxic"))
    dropped_labels = [
        labels[doc_id] for doc_id, _ in set(raw) - set(non_toxic) if doc_id in labels
    ]
    assert sum(dropped_labels) >= max(
        0.9 * len(dropped_labels), sum(labels.values()) / 2
    )
    component_ids = {
        component_id
        for *_, component_id in brute_force.find_jaccard_components(non_toxic, 5, "0.8")
    }
    assert (
        len(deduped) == len(component_ids)
        and {doc_id for doc_id, _ in deduped} == component_ids
    )
    benchmark_items = [item for (item,) in read(sample_dir, "benchmark", "text")]
    assert set(decontaminated) < set(deduped)
    assert not any(
        item in (text or "") for _, text in decontaminated for item in benchmark_items
    )
    changed = [
        before != after for before, after in zip(decontaminated, redacted, strict=True)
    ]
    assert changed == [
        bool(find_secrets_by_regex(text)) for _, text in decontaminated
    ] and any(changed)
    assert not any(find_secrets_by_regex(text) for _, text in redacted)
    assert collect_rows(stage_dfs[-1].filter("piece = 0"), "doc_id") == [
        row[:1] for row in redacted
    ]


def test_pack_stage_preserves_tokens_and_matches_packing_plan(spark, sample_dir, rows):
    docs_df = make_docs_df(spark, rows[:40])
    packed_df = store(corpus_pipeline.pack(spark, docs_df, sample_dir))
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    actual = {
        (row.doc_id, row.piece): sequences[row.sequence_id][4 * row.offset :][
            : 4 * row.length
        ]
        for row in packed_df.collect()
    }
    pieces = tokenize_to_pieces(
        docs_df, queries.SEQUENCE_TOKENS, queries.END_OF_DOCUMENT
    ).collect()
    assert actual == {(row.doc_id, row.piece): row.ids for row in pieces}
    assert_rows(
        packed_df.drop("ids"), collect_rows(queries.build_packing_plan(docs_df))
    )


def test_pipeline_returns_no_rows_for_empty_corpus(spark, sample_dir, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        empty_table = pq.read_table(f"{sample_dir}/{table}.parquet").slice(0, 0)
        pq.write_table(empty_table, tmp_path / f"{table}.parquet")
    assert_rows(corpus_pipeline.run(spark, tmp_path), [])
