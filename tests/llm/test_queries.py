"""The corpus reports and the pipeline over a small folder of tables: columns, one row per document, thresholds, digests."""

from __future__ import annotations

import hashlib
import os
import zlib

import pytest

import corpus_pipeline
from tickweb.llm import bpe, queries, secrets

REPORTS = {
    queries.token_digests: "doc_id n_tokens ids_sha256 decoded_sha256",
    queries.benchmark_leaks: "doc_id n_words n_hit n_items items_sha256 contaminated",
    queries.secret_spans: "doc_id n_assign n_access n_hex base_sha256 spans",
    queries.quality_scores: "doc_id held_out score predicted",
    queries.toxicity_scores: "doc_id held_out score predicted",
    queries.near_duplicate_groups: "doc_id fingerprint component_id",
    queries.quality_verdicts: "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept",
    queries.license_notices: "doc_id n_words n_base first_word last_word base_labels labels score",
    queries.document_languages: "doc_id held_out lang_pred score",
}
FOLDS = {queries.quality_scores: (5, 0), queries.toxicity_scores: (4, 2), queries.document_languages: (4, 2)}


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, data_dir):
    return {r.doc_id: r.text or "" for r in queries.table(spark, data_dir, "documents").collect()}


@pytest.mark.parametrize("report", REPORTS, ids=lambda r: r.__name__)
def test_reports_have_a_row_for_every_document(spark, data_dir, texts, report):
    found = report(spark, data_dir)
    assert found.columns == REPORTS[report].split()
    rows = found.collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    assert all(0 <= r.score <= 1 for r in rows if "score" in found.columns and r.score is not None)
    if report in FOLDS:
        folds, fold = FOLDS[report]
        assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == fold) for r in rows)
    if "predicted" in found.columns:
        assert all(r.predicted == (r.score >= 0.3) for r in rows)


def test_digests_are_of_whole_texts(spark, data_dir, texts):
    sha = lambda data: hashlib.sha256(data).hexdigest()
    coder = bpe.BytePairs(bpe.read_vocabulary())
    for r in queries.token_digests(spark, data_dir).collect():
        ids = coder.encode([texts[r.doc_id]])[0]
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids) // 4, sha(ids), sha(texts[r.doc_id].encode()))
    for r in queries.secret_spans(spark, data_dir).collect():
        spans = [f"{kind}:{a}:{b}" for a, b, kind in secrets.find_secrets(texts[r.doc_id])]
        assert r.spans == ",".join(spans)
        assert r.base_sha256 == sha(",".join(s for s in spans if s.split(":")[0] in ("assign", "access", "hex")).encode())


def test_pages_keep_their_rows(spark, data_dir):
    rows = queries.page_texts(spark, data_dir).collect()
    assert len(rows) == queries.table(spark, data_dir, "pages").count() and all(r.n_chars == len(r.text) for r in rows)


def test_stages_remove_what_they_find(spark, data_dir, texts):
    rows = corpus_pipeline.run(spark, data_dir).collect()
    kept = {r.doc_id for r in rows}
    assert len(kept) == len(rows) < len(texts) and kept <= set(texts)
    rejected = {r.doc_id for r in queries.quality_scores(spark, data_dir).collect() if r.score < 0.05}
    leaks = {r.doc_id for r in queries.benchmark_leaks(spark, data_dir).collect() if r.contaminated}
    assert leaks and not kept & (leaks | rejected)
    groups = {}
    for r in queries.near_duplicate_groups(spark, data_dir).collect():
        groups.setdefault(r.component_id, set()).add(r.doc_id)
    assert all(len(kept & g) <= 1 for g in groups.values())
    coder = bpe.BytePairs(bpe.read_vocabulary())
    assert not any(secrets.find_secrets(coder.decode(r.token_ids)) for r in rows)


def test_every_stage_takes_odd_rows(spark, data_dir):
    """Null and empty texts, repeated rows, no rows at all, and a column whose name clashes with a result's."""
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, fingerprint string"
    rows = [(1, None, None, None, None, "x"), (2, "", None, None, 0, "x"), (3, "one two", "en", "a", 7, "x"), (3, "one two", "en", "a", 7, "x")]
    for name, stage in corpus_pipeline.STAGES:
        for some in (rows, []):
            found = stage(spark, spark.createDataFrame(some, schema), data_dir)
            assert found.count() <= len(some)
            assert name == "tokens" or found.columns == [c.split()[0] for c in schema.split(", ")]
