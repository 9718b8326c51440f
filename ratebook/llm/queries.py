"""Queries that run each operator on a full table with production settings.

Every query takes `(spark, folder)`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.llm.decontamination import flag_contaminated
from ratebook.llm.extraction import extract_text
from ratebook.llm.licenses import KEY_PHRASES, scan_licenses
from ratebook.llm.neighbours import build_index, search, tune_search_effort
from ratebook.llm.packing import plan_batches
from ratebook.llm.quality import score_quality, train_quality
from ratebook.llm.secrets import scan_secrets
from ratebook.llm.simhash import assign_simhash_groups
from ratebook.llm.substrings import remove_duplicate_substrings
from ratebook.llm.tokens import Tokenizer
from ratebook.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity

# Hold out a third of the documents from training so they can be used to measure accuracy.
IS_HELD_OUT = "crc32(string(doc_id)) % 3 = 1"

# Every vector whose id is divisible by this number is a query.
QUERY_STRIDE = 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def train_toxicity_from_folder(
    spark: SparkSession, docs: DataFrame, folder: str
) -> ToxicityModel:
    """Train a toxicity model on `docs` with the folder's labels, excluding held-out documents."""
    return train_toxicity(
        docs, read_table(spark, folder, "labels").where(f"NOT ({IS_HELD_OUT})")
    )


def _format_spans_sql(spans_expr: str, name: str) -> str:
    """Return SQL that formats an array of spans as comma-separated `name:start:end` values."""
    return f"array_join(transform({spans_expr}, s -> concat_ws(':', s.{name}, s.start, s.end)), ',')"


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model trained only on heuristic labels."""
    docs = read_table(spark, folder, "documents")
    return score_quality(docs, train_quality(docs))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_text(read_table(spark, folder, "pages"))
    n_chars_expr = "bigint(length(text)) AS n_chars"
    return extracted.selectExpr("page_id", "url", "text", n_chars_expr, "n_repeats")


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words each document duplicates from earlier ones and hash the remaining text."""
    return remove_duplicate_substrings(
        read_table(spark, folder, "documents")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_removed",
        "sha2(text, 256) AS kept_sha256",
        "longest_repeat",
    )


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the best-matching item."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of known-pattern findings."""
    pattern_findings_expr = "filter(findings, f -> f.kind != 'literal')"
    return scan_secrets(read_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(findings, f -> f.kind = '{kind}'))) AS n_{kind}"
            for kind in ("assign", "access", "hex")
        ),
        f"sha2({_format_spans_sql(pattern_findings_expr, 'kind')}, 256) AS base_sha256",
        f"{_format_spans_sql('findings', 'kind')} AS spans",
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find each query vector's 20 nearest neighbours and report recall against brute force."""
    vectors = read_table(spark, folder, "embeddings")
    index = build_index(vectors)
    queries = vectors.where(F.col("vec_id") % QUERY_STRIDE == 0)
    tuning = tune_search_effort(index, queries)
    return search(index, queries, tuning.effort).withColumn(
        "probe_recall", F.lit(tuning.recall)
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact key phrase positions and all detected licence labels."""

    def format_labels_sql(matches_col: str) -> str:
        return f"array_join(array_sort(array_distinct({matches_col}.label)), ',')"

    phrases = [notice.phrase for notice in KEY_PHRASES]
    key_phrase_matches = F.filter(
        "matches", lambda match: match.phrase.isin(phrases) & (match.max_errors == 0)
    )
    scanned = scan_licenses(read_table(spark, folder, "documents")).withColumn(
        "base", key_phrase_matches
    )
    return scanned.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        f"{format_labels_sql('base')} AS base_labels",
        f"{format_labels_sql('matches')} AS labels",
        "coalesce(array_max(matches.score), 0) AS score",
        f"{_format_spans_sql('matches', 'label')} AS spans",
    )


def simhash_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return assign_simhash_groups(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and whether it was held out from training."""
    docs = read_table(spark, folder, "documents")
    scored = score_toxicity(docs, train_toxicity_from_folder(spark, docs, folder))
    return scored.selectExpr(
        "doc_id", f"{IS_HELD_OUT} AS held_out", "score", "predicted"
    )


def training_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Split documents into sequences and assign each sequence a bucket, batch and slot."""
    return plan_batches(read_table(spark, folder, "documents"), Tokenizer(spark))
