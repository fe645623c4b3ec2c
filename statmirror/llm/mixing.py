"""Mix data sources to target weights, with a cap on the number of epochs per source."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmirror.llm.frames import (
    doc_id,
    row_struct,
    with_row_index,
    with_exclusive_cumsum,
)
from statmirror.llm.texts import WORD_PATTERN
from statmirror.operators.skew import Lookup, join_lookup
from statmirror.scratch import materialize, materialize_measured

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str, float], default_weight: float = 0.0
) -> Weighting:
    """Assign weights by source name. Unlisted and null sources get ``default_weight``."""
    by_name = F.map_from_arrays(
        F.lit(list(weights)), F.lit(list(map(float, weights.values())))
    )
    weight = F.try_element_at(by_name.cast("map<string,double>"), F.col("source"))
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(weight, F.lit(default_weight))
    )


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        weight_index = (F.col("position") % len(weights)).cast("int")
        indexed = with_row_index(sources, "position", F.asc_nulls_last("source"))
        return indexed.withColumn(
            "weight", F.get(F.lit(list(map(float, weights))), weight_index)
        )

    return assign_weights


@dataclass(frozen=True)
class Mixture:
    """A sampling plan with one rule per source, so applying it needs no document-level join."""

    sizes: DataFrame
    rules: Lookup
    seed: int

    def shares(self) -> DataFrame:
        """Return each row's ``size``, source size, ``target`` and sampled words (``taken``)."""
        return self._with_copies(self.sizes).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (F.col("copies") * F.col("size")).alias("taken"),
            "copies",
            "key.source",
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus: each row of the planned ``docs``, unchanged, once per copy."""
        with_copies = self._with_copies(
            docs.select(row_struct(), _key(), _seeded_sort_key(self.seed))
        )
        return with_copies.select(F.inline(F.array_repeat("row", F.col("copies"))))

    def _with_copies(self, df: DataFrame) -> DataFrame:
        has_extra_copy = F.coalesce(F.col("draw") <= F.col("last_draw"), F.lit(False))
        with_rules = join_lookup(df, self.rules, ["key"])
        return with_rules.withColumn(
            "copies", F.col("whole_epochs") + has_extra_copy.cast("int")
        )


def plan_mixture(
    docs: DataFrame,
    weight_fn: Weighting,
    budget: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> Mixture:
    """Allocate ``budget`` times the total word count across sources by capped water-filling.

    Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed
    by weight until no cap is exceeded. If the budget exceeds the sum of the caps, all sources stay
    at their cap. Every document is included once per full epoch of its source. The partial epoch
    samples whole documents in seeded order, missing the target by at most half a document
    (including its duplicates).

    A null ``source`` is its own source. Sources with no weight or no words get no allocation. Null
    and empty texts have size 0. Duplicate rows all count and get the same number of copies.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )
    sizes = docs.select(doc_id(), _key(), _seeded_sort_key(seed), size.alias("size"))
    sizes, total_words = materialize_measured(
        sizes, "sizes", F.coalesce(F.sum("size"), F.lit(0))
    )
    sources = sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        weight_fn(sources.withColumn("source", F.col("key.source"))), "sources"
    )

    epochs = F.floor(F.coalesce(F.try_divide("target", "source_size"), F.lit(0))).cast(
        "int"
    )
    targets = Lookup.measure(
        water_fill(sources, budget * total_words, max_epochs).select(
            "key", "source_size", "target", epochs.alias("whole_epochs")
        )
    )
    draws = sizes.groupBy("key", "draw").agg(F.sum("size").alias("size"))
    draws = with_exclusive_cumsum(draws, "before", F.col("size"), "key", "draw")
    partial_epoch_words = F.col("target") - F.col("whole_epochs") * F.col("source_size")
    cutoffs = (
        join_lookup(draws, targets, ["key"])
        .filter(F.col("before") + F.col("size") / 2 < partial_epoch_words)
        .groupBy("key")
        .agg(F.max("draw").alias("last_draw"))
    )
    return Mixture(
        sizes, Lookup.measure(targets.rows.join(cutoffs, "key", "left")), seed
    )


def water_fill(sources: DataFrame, word_budget: float, max_epochs: int) -> DataFrame:
    """Add each source's ``target``, given its ``weight`` and ``source_size``.

    The water level is the number of words per unit of weight. Each iteration fixes the sources that
    have reached their cap and redistributes the remaining budget, until the level converges.
    """
    cap = max_epochs * F.col("source_size")
    weight = F.greatest("weight", F.lit(0.0))
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, weight))
        ).first()
        next_level = (
            (word_budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn(
                "target", F.least(weight * level, cap.cast("double"))
            )
        level = next_level


def _key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("key")


def _seeded_sort_key(seed: int) -> Column:
    """Return a seeded hash of ``doc_id`` to sort by, falling back to the text if the id is null."""
    text = F.when(F.col("doc_id").isNull(), F.col("text"))
    return F.xxhash64(F.lit(seed), F.col("doc_id").cast("bigint"), text).alias("draw")
