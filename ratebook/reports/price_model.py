"""A model of expected prices, used to detect data entry errors before they are published.

    ln(price) = intercept + service effect + destination effect + interaction effect

Each effect is the mean residual after the preceding effects. Unseen values have zero effect, so a
new pair falls back to its service and destination effects, or to the intercept if both are unseen.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.schemas import SOURCE_KEY
from ratebook.toolkit.combine import hot_join
from ratebook.toolkit.scratch import materialize, materialize_with_metrics

# Log prices are stored as integer multiples of 1 / FIXED_POINT_SCALE. Integer sums do not depend on
# row order, so fitting is deterministic.
FIXED_POINT_SCALE = 10_000

# The (group keys, prior weight) of each effect, in fitting order. The prior weight is a pseudocount
# of zero-residual lines that shrinks the effects of rare keys towards zero.
_EFFECTS = [
    (["service"], 0),
    (["destination"], 1),
    (["service"], 0),
    (SOURCE_KEY, 0.25),
]


def _add_effect(df: DataFrame, effects: DataFrame) -> DataFrame:
    join_keys = [name for name in effects.columns if name != "effect"]
    joined = hot_join(df, effects, join_keys, "left")
    return joined.withColumn("fitted", F.expr("fitted + coalesce(effect, 0)")).drop(
        "effect"
    )


@dataclass(frozen=True)
class PriceModel:
    level: int
    effects: list[DataFrame]

    @classmethod
    def fit(cls, lines: DataFrame) -> "PriceModel":
        """Fit the model on lines with a positive price."""
        log_price_sum = F.expr(
            f"sum(bigint(round(ln(price) * {FIXED_POINT_SCALE}))) AS total"
        )
        pair_stats = (
            lines.where("price > 0")
            .groupBy(SOURCE_KEY)
            .agg(F.count("*").alias("n"), log_price_sum)
        )
        pair_stats, intercept = materialize_with_metrics(
            pair_stats, "pairs", "sum(total) div sum(n)"
        )
        pair_stats = pair_stats.withColumn("fitted", F.lit(intercept))
        effects = []
        for group_keys, prior_weight in _EFFECTS:
            mean_residual = (
                f"sum(total - n * fitted) / (double(sum(n)) + {prior_weight})"
            )
            effect = pair_stats.groupBy(group_keys).agg(
                F.expr(f"bigint(round({mean_residual})) AS effect")
            )
            effects.append(materialize(effect, "effects"))
            pair_stats = _add_effect(pair_stats, effects[-1])
        return cls(intercept, effects)

    def predict(self, lines: DataFrame, tolerance: float = 5) -> DataFrame:
        """Add `expected_price`, and `is_suspect` for prices off by a factor above `tolerance`."""
        predictions = lines.withColumn("fitted", F.lit(self.level))
        for effects in self.effects:
            predictions = _add_effect(predictions, effects)
        price = F.col("price").cast("double")
        expected = F.exp(F.col("fitted") / FIXED_POINT_SCALE)
        is_suspect = (price > expected * tolerance) | (price < expected / tolerance)
        return predictions.select(
            *lines.columns,
            expected.alias("expected_price"),
            is_suspect.alias("is_suspect"),
        )
