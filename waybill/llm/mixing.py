"""Resample sources to target weights using Poisson sampling.

A source's sampling *rate* is its target size divided by its actual size. Each document's copy count is drawn from a
Poisson distribution with that mean, by evaluating the inverse CDF at a hash of the document. Sampling therefore needs
no random state and is deterministic across task retries. The copies are then globally shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.binding import bind_once
from waybill.llm.columns import text_or_empty, unique_column_name
from waybill.operators.joins import join_lookup
from waybill.session import materialize

# Copies are generated in batches of this size. If a source's rate exceeds it, batches are repartitioned to avoid skew.
_COPIES_PER_BATCH = 64


def compute_sampling_rates(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    scale: float = 1.0,
) -> DataFrame:
    """Return each ``source`` with its ``size`` in characters, target ``share`` and sampling ``rate``.

    Shares are proportional to ``weights`` (0 for unlisted sources), or to ``size ** exponent`` if no weights are
    given. The target size is ``scale`` times the corpus size. Null or empty text counts as one character, and a null
    source is treated like any other. If all weights are 0, all rates are 0.
    """
    if not all(0 <= value < math.inf for value in (scale, *(weights or {}).values())):
        raise ValueError("weights and scale must be finite and not negative")
    weight = F.pow("size", F.lit(exponent))
    if weights is not None:
        map_args = [
            F.lit(arg)
            for name in weights
            if name is not None
            for arg in (name, float(weights[name]))
        ]
        source_weight = F.create_map(*map_args).cast("map<string, double>")[
            F.col("source")
        ]
        weight = F.zeroifnull(
            F.when(F.col("source").isNull(), float(weights.get(None, 0))).otherwise(
                source_weight
            )
        )
    size = F.sum(F.greatest(F.length(text_or_empty()), F.lit(1)))
    sources_df = materialize(
        documents.groupBy("source").agg(size.alias("size")).withColumn("weight", weight)
    )
    total_size, total_weight = sources_df.agg(
        F.sum("size"), F.sum(F.col("weight"))
    ).first()
    share = F.col("weight") / (total_weight or 1.0)
    rate = share * (scale * (total_size or 0)) / F.col("size")
    return sources_df.select("source", "size", share.alias("share"), rate.alias("rate"))


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    scale: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Upsample or downsample each source so that its expected share matches ``compute_sampling_rates``.

    Adds ``copy_no``, the zero-based copy index, and a pseudorandom ``shuffle_key`` by which the result is sorted.
    Sampling is determined by ``seed``, ``doc_id`` and the full ``text``, any of which may be null: rows with the same
    values and source get the same copies. Empty input returns an empty result.
    """
    source_col, rate_col, hash_col, copies_col, batch_col = (
        unique_column_name(documents, n)
        for n in ("source", "rate", "draw", "copies", "lot")
    )
    source_key = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias(source_col)
    rates_df = compute_sampling_rates(documents, weights, exponent, scale).select(
        source_key, F.col("rate").alias(rate_col)
    )
    uniform = (F.shiftrightunsigned(hash_col, 12) + 0.5) / 2.0**52
    batches_df = (
        join_lookup(documents.select("*", source_key), rates_df, [source_col], "inner")
        .withColumn(hash_col, F.xxhash64(F.lit(seed), "doc_id", "text"))
        .withColumn(copies_col, poisson_quantile(F.col(rate_col), uniform))
        .withColumn(
            batch_col,
            F.explode(
                F.when(
                    F.col(copies_col) > 0,
                    F.sequence(
                        F.lit(0), F.col(copies_col) - 1, F.lit(_COPIES_PER_BATCH)
                    ),
                )
            ),
        )
    )
    if not rates_df.filter(F.col(rate_col) > _COPIES_PER_BATCH).isEmpty():
        batches_df = batches_df.repartition(
            int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            hash_col,
            batch_col,
        )
    return (
        batches_df.withColumn(
            "copy_no",
            F.explode(
                F.sequence(
                    batch_col,
                    F.least(F.col(batch_col) + _COPIES_PER_BATCH, F.col(copies_col))
                    - 1,
                )
            ),
        )
        .withColumn("shuffle_key", F.xxhash64(hash_col, "copy_no"))
        .drop(source_col, rate_col, hash_col, copies_col, batch_col)
        .orderBy("shuffle_key")
    )


def poisson_quantile(mean: Column, probability: Column) -> Column:
    """Return the smallest count at which the Poisson CDF reaches ``probability``.

    The support is truncated to a range whose excluded mass is below double precision, and terms are computed relative
    to the first in that range. This avoids underflow for large means and keeps the cost at O(sqrt(mean)).
    """
    half_width = 9 * F.sqrt(mean) + 12
    lower_bound = F.greatest(F.floor(mean - half_width), F.lit(0))
    counts = F.sequence(lower_bound, F.ceil(mean + half_width))

    def scan_cdf(threshold: Column) -> Column:
        def step(state: Column, count: Column) -> Column:
            total = state["total"] + state["term"]
            quantile = state["quantile"] + (total < threshold).cast("bigint")
            return _make_quantile_state(
                state["term"] * mean / (count + 1), total, quantile
            )

        return F.aggregate(
            counts, _make_quantile_state(F.lit(1.0), F.lit(0.0), lower_bound), step
        )

    return bind_once(probability * scan_cdf(F.lit(0.0))["total"], scan_cdf)["quantile"]


def _make_quantile_state(term: Column, total: Column, quantile: Column) -> Column:
    return F.struct(
        term.alias("term"), total.alias("total"), quantile.alias("quantile")
    )
