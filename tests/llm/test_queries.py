"""Tests for the corpus queries and pipeline on the sample tables."""

import html
import re
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ratebook import Store
from ratebook.llm import queries
from ratebook.llm.secrets import scan_secrets
from ratebook.llm.tokens import Tokenizer
from ratebook.queries.statements import load_sql_statements
from ratebook.toolkit.scratch import materialize
from tests.llm.support import make_edge_case_rows
from tests.support.compare import assert_matches_sql, assert_same_rows, frame

STATEMENTS = load_sql_statements(queries, with_terms=False)


@pytest.fixture(scope="module")
def corpus(sample):
    """Return the path of the smallest sample with enough labels to train the toxicity model."""
    return sample.replace("sf0.001", "sf0.01")


def read_table_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, corpus, name):
    n_sql_columns = {"substring_dedup": 4, "license_scan": 6}[name]
    result_df = getattr(queries, name)(spark, corpus)
    assert_matches_sql(
        result_df.select(result_df.columns[:n_sql_columns]), STATEMENTS[name], corpus
    )


def test_main_texts_extracts_article_content(spark, corpus):
    def extract_article_text(page_html):
        blocks = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1].split(
            "<p>"
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    expected = [
        (
            page["page_id"],
            page["url"],
            text := extract_article_text(page["html"]),
            len(text),
        )
        for page in read_table_rows(corpus, "pages")
    ]
    assert_same_rows(queries.main_texts(spark, corpus).drop("n_repeats"), expected)


def test_secret_digest_includes_pattern_matches_and_excludes_literals(spark, corpus):
    scans = queries.secret_scan(spark, corpus).collect()
    assert any("literal" in scan.spans for scan in scans)
    for scan in scans:
        pattern_spans = re.findall(r"(?:assign|access|hex):\d+:\d+", scan.spans)
        assert scan.base_sha256 == sha256(",".join(pattern_spans).encode()).hexdigest()
        assert scan[1:4] == tuple(map(scan.spans.count, ["assign", "access", "hex"]))


def test_scores_agree_with_held_out_labels(spark, corpus):
    labels_df = queries.read_table(spark, corpus, "labels")
    quality_df = queries.quality_scores(spark, corpus).join(labels_df, "doc_id")
    assert quality_df.selectExpr("avg(int(int(keep) = quality))").first()[0] > 0.97
    toxicity_df = (
        queries.toxicity_scores(spark, corpus)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rate_by_label = dict(
        toxicity_df.groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[0] < 0.02 and positive_rate_by_label[1] > 0.6


def test_each_stage_processes_previous_stage_output(spark, corpus):
    docs_df = queries.read_table(spark, corpus, "documents")
    edge_cases_df = frame(spark, "doc_id long, text string", make_edge_case_rows(10**9))
    results = [docs_df.unionByName(edge_cases_df, allowMissingColumns=True)]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], corpus), name))
    assert all(df.dtypes == docs_df.dtypes for df in results[:-1])
    (
        input_ids,
        non_toxic_ids,
        deduped_ids,
        decontaminated_ids,
        redacted_ids,
        packed_ids,
    ) = ({row.doc_id for row in df.select("doc_id").collect()} for df in results)
    assert (
        input_ids
        > non_toxic_ids
        > deduped_ids
        > decontaminated_ids
        == redacted_ids
        == packed_ids
    )
    assert results[2].count() == results[2].select("text").distinct().count()
    contaminated_rows = (
        queries.contamination(spark, corpus).where("contaminated").collect()
    )
    assert deduped_ids - decontaminated_ids == deduped_ids & {
        row.doc_id for row in contaminated_rows
    }
    before_df, after_df = (
        scan_secrets(df).where("size(findings) > 0") for df in results[3:5]
    )
    assert after_df.isEmpty() and not before_df.isEmpty()
    assert results[4].where("n_chars != length(text)").isEmpty()


def test_pipeline_handles_empty_corpus(spark, corpus, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        empty_table = pq.read_schema(f"{corpus}/{name}.parquet").empty_table()
        pq.write_table(empty_table, tmp_path / f"{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_interrupted_pipeline_resumes_without_losing_tokens(
    spark, sample, tmp_path, monkeypatch, capsys
):
    def interrupt(*_):
        raise InterruptedError

    stages = corpus_pipeline.STAGES
    root = str(tmp_path)
    failing_stages = [(name, interrupt) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(InterruptedError):
        corpus_pipeline.run_pipeline(Store(spark, root), sample)
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    corpus_pipeline.main([sample, root, "--pad-id=-1"])

    store = Store(spark, root)
    assert f"batches: {store.read('batches').count()} rows" in capsys.readouterr().out
    packed_df = (
        store.read("batches")
        .selectExpr("explode(flatten(input_ids)) AS id")
        .where("id >= 0")
    )
    expected_df = store.read("secret_scan").select(
        F.explode(Tokenizer(spark).ids("text")).alias("id")
    )
    assert_same_rows(packed_df.groupBy("id").count(), expected_df.groupBy("id").count())
