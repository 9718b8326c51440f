"""Fuzzy matching of unmapped destinations to mapped ones, without comparing all pairs.

Names are matched in order of increasing edit distance, so only the few without a close match need
a wide search.

- Two names within one edit are equal once a wildcard is placed in each. Only the best candidate is
  kept per wildcard pattern, so a name joins to at most as many candidates as it has patterns.
- Within k edits, at least one of any k + 1 disjoint n-grams of a name is unchanged. Each name joins
  on the n-grams that the fewest candidates contain, so a prefix shared by all names adds no pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.operators.routing import find_unmapped_lines
from ratebook.schemas import SOURCE_KEY
from ratebook.toolkit.combine import hot_join, flag_matches, union_all, semi_join
from ratebook.toolkit.scratch import materialize, materialize_with_metrics

_NGRAM_SIZES_EXPR = "explode(array(1, 2, 3, 5)) AS size"
_NGRAM_JOIN_KEY = ["service", "piece"]


def _wildcard_hashes_expr(column: str) -> str:
    """Build SQL that hashes a string and each variant with one wildcard inserted or substituted."""
    variant_hash = f"xxhash64(left({column}, at), at, substr({column}, at + width + 1))"
    position_hashes = f"transform(array(0, 1), width -> {variant_hash})"
    all_hashes = f"transform(sequence(0, length({column})), at -> {position_hashes})"
    return f"explode(array_append(flatten({all_hashes}), xxhash64({column}))) AS hole"


def find_candidates_within_one_edit(
    names: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return name-candidate pairs that include the best match if it is at most one edit away."""
    by_pattern = candidates.selectExpr("*", _wildcard_hashes_expr("spelling")).groupBy(
        "service", "hole"
    )
    best_per_pattern = by_pattern.agg(
        F.expr("min(struct(suggestion, spelling)) AS first")
    )
    pairs = hot_join(
        names.selectExpr("*", _wildcard_hashes_expr("typed")),
        best_per_pattern,
        ["service", "hole"],
    )
    return pairs.select(*names.columns, "first.*")


def find_candidates_within_edits(
    names: DataFrame, candidates: DataFrame, max_edits: int
) -> DataFrame:
    """Return a superset of the name-candidate pairs that are at most `max_edits` apart.

    A name too short to split joins on the empty n-gram, which matches all short enough candidates.
    """
    all_ngrams_expr = (
        "transform(sequence(1, length(spelling)), at -> substr(spelling, at, size))"
    )
    is_valid_ngram = (
        f"length(piece) = size OR piece = '' AND length(spelling) <= {2 * max_edits}"
    )
    valid_ngrams_expr = (
        f"filter(array_append({all_ngrams_expr}, ''), piece -> {is_valid_ngram})"
    )
    candidate_ngrams = candidates.selectExpr("*", _NGRAM_SIZES_EXPR).selectExpr(
        *candidates.columns, f"explode(array_distinct({valid_ngrams_expr})) AS piece"
    )
    frequencies = candidate_ngrams.groupBy(_NGRAM_JOIN_KEY).agg(F.count("*").alias("n"))

    # N-grams of the same size do not overlap if their offsets are equal modulo that size.
    name_ngrams = (
        names.selectExpr("*", _NGRAM_SIZES_EXPR)
        .where(f"length(typed) >= size * {max_edits + 1}")
        .selectExpr("*", "explode(sequence(1, length(typed) - size + 1)) AS at")
        .selectExpr("*", "at % size AS remainder", "substr(typed, at, size) AS piece")
    )
    rarest_expr = f"slice(sort_array(collect_list((coalesce(n, 0) AS n, piece))), 1, {max_edits + 1})"
    cost_expr = "aggregate(rarest.n, 0L, (total, n) -> total + n)"
    selected_ngrams = (
        hot_join(name_ngrams, frequencies, _NGRAM_JOIN_KEY, "left")
        .groupBy(*names.columns, "size", "remainder")
        .agg(F.expr(f"{rarest_expr} AS rarest"))
        .where(f"size(rarest) > {max_edits}")
        .groupBy(names.columns)
        .agg(F.expr(f"min(struct({cost_expr}, rarest.piece)).piece AS pieces"))
        .selectExpr(*names.columns, "explode(array_distinct(pieces)) AS piece")
    )
    short_names = names.where(f"length(typed) <= {max_edits}").withColumn(
        "piece", F.lit("")
    )
    return hot_join(
        selected_ngrams.union(short_names), candidate_ngrams, _NGRAM_JOIN_KEY
    )


def suggest_mappings(
    lines: DataFrame, mapping: DataFrame, max_edits: int = 3
) -> DataFrame:
    """Suggest the closest mapped destination in the same service for each unmapped source key.

    Names are lowercased and trimmed before comparison. Ties go to the destination that sorts first.
    """
    names = (
        find_unmapped_lines(lines, mapping)
        .groupBy(SOURCE_KEY)
        .agg(
            F.count("*").alias("n_lines"),
            F.count_distinct("batch_id").alias("n_batches"),
        )
        .withColumn("typed", F.lower(F.trim("destination")))
    )
    names = materialize(
        flag_matches(names, mapping, ["service"], "service_known"), "unmapped"
    )
    mapped = mapping.where("destination NOT IN ('', '*')").selectExpr(
        "service", "destination AS suggestion", "lower(trim(destination)) AS spelling"
    )
    unmatched = names.where("service_known").select(*SOURCE_KEY, "typed")
    matched_dfs = []
    for edits in range(min(1, max_edits), max_edits + 1):
        candidates = semi_join(mapped, unmatched, ["service"]).distinct()
        if edits > 1:
            pairs = find_candidates_within_edits(unmatched, candidates, edits)
        else:
            pairs = find_candidates_within_one_edit(unmatched, candidates)
        scored = pairs.withColumn("edits", F.levenshtein("typed", "spelling", edits))
        scored = scored.where("edits >= 0").groupBy(SOURCE_KEY)
        best_matches = scored.agg(F.expr("min(struct(edits, suggestion)) AS best"))
        results, n_unmatched = materialize_with_metrics(
            unmatched.join(best_matches, SOURCE_KEY, "left"),
            "tried",
            "count_if(best IS NULL)",
        )
        matched_dfs.append(results.where("best IS NOT NULL"))
        unmatched = results.where("best IS NULL").drop("best")
        if not n_unmatched:
            break
    return names.join(union_all(matched_dfs), SOURCE_KEY, "left").select(
        *SOURCE_KEY,
        "n_lines",
        "n_batches",
        "service_known",
        "best.suggestion",
        "best.edits",
    )
