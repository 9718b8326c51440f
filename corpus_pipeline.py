"""Pipeline that cleans raw documents and packs them into training batches.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
`documents`, `labels` and `benchmark` tables. To persist the cleaned documents and token batches:

    spark-submit corpus_pipeline.py FOLDER STORE
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ratebook import Store, get_spark
from ratebook.llm.decontamination import drop_contaminated
from ratebook.llm.packing import build_padded_batches, plan_batches
from ratebook.llm.queries import read_table, train_toxicity_from_folder
from ratebook.llm.secrets import redact_secrets
from ratebook.llm.simhash import drop_near_duplicates
from ratebook.llm.tokens import Tokenizer
from ratebook.llm.toxicity import drop_toxic
from ratebook.sources.changes import Changes
from ratebook.toolkit.scratch import freeing_shuffles, materialize

# First unused token ID in the default vocabulary.
PAD_ID = 50_256


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on `labels` and drop the documents it flags."""
    return drop_toxic(docs, train_toxicity_from_folder(spark, docs, sf_dir))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the lowest ID in each group."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars`. No documents are dropped."""
    return redact_secrets(docs, length="n_chars")


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into sequences and assign each a bucket, batch and slot."""
    return plan_batches(docs, Tokenizer(spark))


STAGES = [
    ("toxicity", toxicity),
    ("simhash_near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("secret_scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    with freeing_shuffles(spark):
        for name, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def run_pipeline(store: Store, sf_dir: str, pad_id: int = PAD_ID) -> None:
    """Commit each stage's output to `store` under the stage's name, then the padded `batches`.

    Stages whose table already exists are skipped, so an interrupted run resumes where it stopped.
    A store can therefore only be used for one corpus.
    """
    spark = store.spark
    with store.writing(), freeing_shuffles(spark):
        docs = read_table(spark, sf_dir, "documents")
        for name, stage in STAGES:
            if name not in store:
                store.commit(Changes(replace={name: stage(spark, docs, sf_dir)}))
            cleaned_docs, docs = docs, store.read(name)
        if "batches" not in store:
            batches = build_padded_batches(docs, cleaned_docs, Tokenizer(spark), pad_id)
            store.commit(Changes(replace={"batches": batches}))


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        description="Clean a corpus and pack it into training batches."
    )
    parser.add_argument(
        "folder", help="holds documents, labels and benchmark as <name>.parquet"
    )
    parser.add_argument("store", help="where the result of every stage is kept")
    parser.add_argument(
        "--pad-id", type=int, default=PAD_ID, help="the token that fills batches"
    )
    args = parser.parse_args(argv)
    store = Store(get_spark(), args.store)
    run_pipeline(store, args.folder, args.pad_id)
    for name in store.table_names:
        print(f"{name}: {store.read(name).count()} rows")


if __name__ == "__main__":
    main()
