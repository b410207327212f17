"""Table constraints as data-quality checks: not null, value ranges, unique keys and foreign keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.operators.joins import join_lookup
from waybill.session import materialize

# Maps each rule name to a predicate that is true for violating rows. A null result is not a violation.
Rules = Mapping[str, Column]


def violates_any_rule(rules: Rules) -> Column:
    """Return whether a row violates at least one rule."""
    return F.coalesce(reduce(or_, rules.values()), F.lit(False))


def violated_rule_names(rules: Rules) -> Column:
    """Return the comma-separated names of the rules a row violates, in the order given."""
    return F.concat_ws(
        ",", *(F.when(is_violated, name) for name, is_violated in rules.items())
    )


def count_violations(df: DataFrame, rules: Rules) -> DataFrame:
    """Return one row per rule with its ``checked_rows`` and ``violating_rows`` counts, computed in a single pass."""
    counts = [
        F.struct(
            F.lit(name).alias("rule_name"),
            F.count("*").alias("checked_rows"),
            F.count_if(is_violated).alias("violating_rows"),
        )
        for name, is_violated in rules.items()
    ]
    return df.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their ``row_count``. Keys containing a null are ignored."""
    counts_df = (
        df.dropna(subset=list(keys)).groupBy(*keys).agg(F.count("*").alias("row_count"))
    )
    return counts_df.filter(F.col("row_count") > 1)


def find_key_conflicts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the result of ``find_duplicate_keys`` with a ``distinct_rows`` count, where 1 means exact duplicates.

    Full rows are compared only for duplicate keys, so a table without any costs one scan of its key columns.
    """
    duplicate_keys_df = materialize(find_duplicate_keys(df, keys))
    distinct_rows_df = join_lookup(df, duplicate_keys_df, keys, "inner").distinct()
    return distinct_rows_df.groupBy(*keys, "row_count").agg(
        F.count("*").alias("distinct_rows")
    )


def count_orphans(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return one row counting all child rows, those with a null foreign key, and orphaned rows and keys.

    An orphan has a non-null foreign key with no match in ``parent_key``, which must be unique.
    """
    key_counts_df = child_df.groupBy(F.col(foreign_key).alias("link")).agg(
        F.count("*").alias("uses")
    )
    parent_keys_df = parent_df.select(
        F.col(parent_key).alias("link"), F.lit(True).alias("is_known")
    )
    is_orphan = F.col("link").isNotNull() & F.col("is_known").isNull()

    def count_rows_where(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("uses"))))

    return key_counts_df.join(parent_keys_df, "link", "left").agg(
        count_rows_where(F.lit(True)).alias("child_rows"),
        count_rows_where(F.col("link").isNull()).alias("null_rows"),
        count_rows_where(is_orphan).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_keys"),
    )
