"""Synthetic document generators for the corpus tests."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.compare import frame

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "document row fingerprint score variant start length n_words host shard toxic vector size "
    "count findings matches item seed tokens bucket digest n"
).split()

_SYLLABLES = "ba de ki lo mu na pe ri so tu va we xi yo zu".split()
_SHORT_WORDS = "the of and a to in is it".split()


def make_df(spark: SparkSession, schema: str, data) -> DataFrame:
    """Create a DataFrame with extra columns added to expose column name collisions."""
    extra_cols = dict.fromkeys(CLASHING_COLUMNS, F.lit("extra"))
    data = frame(spark, schema, data)
    return data.withColumns(
        {name: extra_cols[name] for name in extra_cols if name not in data.columns}
    )


def make_documents_df(spark: SparkSession, data) -> DataFrame:
    return make_df(spark, "doc_id long, text string", data)


def generate_words(rng: Random, n_words: int) -> list[str]:
    """Generate random words, about a third of which are short stop words."""
    return [
        (
            rng.choice(_SHORT_WORDS)
            if rng.random() < 0.33
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    ]


def prose(rng: Random, n_words: int) -> str:
    """Generate `n_words` of synthetic text in sentences of up to ten words."""
    sentences = (
        generate_words(rng, min(10, n_words - offset))
        for offset in range(0, n_words, 10)
    )
    return " ".join(" ".join(sentence).capitalize() + "." for sentence in sentences)


def make_edge_case_rows(first_id: int) -> list[tuple]:
    """Return null, empty, blank and very long texts, a duplicate row, and duplicate or null ids."""
    rng = Random(first_id)
    duplicate_row = (first_id + 4, prose(rng, 40))
    return [
        (first_id, None),
        (first_id + 1, ""),
        (first_id + 2, " \t\r\n\x0b\x0c"),
        (first_id + 3, prose(rng, 30_000)),
        duplicate_row,
        duplicate_row,
        (first_id + 5, prose(rng, 30)),
        (first_id + 5, prose(rng, 30)),
        (first_id + 6, "Ünï 𝔸 \x00 " + "x" * 5_000),
        (None, prose(rng, 30)),
        (None, None),
    ]
