"""Weighted sampling of sources, with a cap on the number of epochs per source.

Sizes are measured in words. Target sizes are computed by capped water-filling: allocate the budget
by weight, clamp any source above its cap, and redistribute the excess until none exceeds its cap.
Each source is repeated for as many full epochs as its target allows. The remainder is a prefix of
its documents in a seeded random order, which misses the target by at most half a document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialtally.llm.frames import text_or_empty
from dialtally.llm.texts import WORD_PATTERN
from dialtally.operators.ordering import with_row_number
from dialtally.operators.skew import broadcast_if_small
from dialtally.storage.folders import checkpoint


@dataclass(frozen=True)
class SourceMix:
    """A sampling plan that sets the repeat count for each row of ``documents``.

    A null source is treated as its own source. Null or blank texts have size 0 and are never
    sampled, and long texts are never truncated. Rows are not deduplicated; those with the same
    source, id and text get the same repeat count. Empty input produces empty results.
    """

    documents: DataFrame
    seed: int
    sizes: DataFrame
    quotas: DataFrame

    @classmethod
    def plan(
        cls,
        documents: DataFrame,
        weights: DataFrame,
        budget: float = 1.0,
        max_epochs: float = 3.0,
        seed: int = 0,
    ) -> SourceMix:
        """Plan a mix of ``budget`` times the total word count, given a ``weight`` per ``source``.

        Sources without a positive weight are not sampled, and multiple weights for a source are
        summed. If the caps sum to less than the budget, every weighted source gets its cap.
        """
        size = (
            F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
            .cast("long")
            .alias("size")
        )
        sizes = checkpoint(
            documents.select("doc_id", _source_key(), size, _sampling_hash(seed))
        )
        grouped_weights = weights.filter(F.col("weight") > 0).groupBy(_source_key())
        sources = checkpoint(
            sizes.groupBy("key")
            .agg(F.sum("size").alias("source_size"))
            .join(
                grouped_weights.agg(F.sum("weight").cast("double").alias("weight")),
                "key",
                "left",
            )
            .fillna({"weight": 0.0})
        )
        targets = _water_fill(sources, budget, max_epochs)
        return cls(
            documents,
            seed,
            sizes,
            broadcast_if_small(checkpoint(_compute_quotas(sizes, targets))),
        )

    def report(self) -> DataFrame:
        """Return each row's ``size``, source size, source ``target`` and words ``taken``."""
        copies = _repeat_count(F.col("size") > 0)
        return self.sizes.join(self.quotas, "key").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (copies * F.col("size")).alias("taken"),
            copies.alias("copies"),
            F.col("key")[0].alias("source"),
        )

    def sample(self) -> DataFrame:
        """Return the sampled rows with all their columns, repeated according to the plan."""
        has_words = text_or_empty().rlike(WORD_PATTERN).alias("has_words")
        rows = self.documents.select(
            F.struct("*").alias("row"),
            _source_key(),
            _sampling_hash(self.seed),
            has_words,
        )
        repeats = F.explode(F.array_repeat(F.lit(0), _repeat_count(F.col("has_words"))))
        return rows.join(self.quotas, "key").select("row", repeats).select("row.*")


def assign_round_robin_weights(
    documents: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    sources = with_row_number(
        documents.select("source").distinct(), [], [F.asc_nulls_last("source")]
    )
    weight_index = ((F.col("position") - 1) % len(weights)).cast("int")
    return sources.select("source", F.lit(list(weights))[weight_index].alias("weight"))


def _water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target``: its weight times the water level, clamped to its cap."""
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    level, prev_capped_count = 0.0, None
    while True:
        is_capped = weight * level >= cap
        capped_count, remaining_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size") * budget
            - F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            return sources.withColumn("target", F.least(weight * level, cap))
        level = max(level, remaining_words / uncapped_weight)
        prev_capped_count = capped_count


def _compute_quotas(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute each source's full ``epochs`` and its partial epoch's hash cutoff, ``last_draw``."""
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = targets.withColumns(
        {
            "epochs": epochs.cast("int"),
            "rest": F.col("target") - epochs * F.col("source_size"),
        }
    )
    sizes_by_hash = sizes.groupBy("key", "draw").agg(F.sum("size").alias("size"))
    cutoffs = (
        with_row_number(sizes_by_hash, ["key"], ["draw"], weight="size")
        .join(broadcast_if_small(targets.select("key", "rest")), "key")
        .filter(F.col("position") - F.col("size") / 2 < F.col("rest"))
        .groupBy("key")
        .agg(F.max("draw").alias("last_draw"))
    )
    return targets.join(cutoffs, "key", "left").drop("rest")


def _source_key() -> Column:
    """Wrap the source in an array to make a null-safe join key."""
    return F.array("source").alias("key")


def _sampling_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw")


def _repeat_count(has_words: Column) -> Column:
    extra_copy = F.when(F.col("draw") <= F.col("last_draw"), 1).otherwise(0)
    return F.when(has_words, F.col("epochs") + extra_copy).otherwise(0)
