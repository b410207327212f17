"""Connected components, and co-membership counts that avoid self-joining the members of large groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.operators.joins import join_lookup
from waybill.session import materialize, inherit_size_bound

# Member pairs are enumerated only for groups up to this size, which bounds the number of pairs per membership.
_SMALL_GROUP_SIZE = 16

# A group's classes are hashed into blocks of about this size, so each block can be joined in a separate task.
_CLASSES_PER_BLOCK = 64


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component``, identified by the component's smallest node.

    Implements the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It
    reduces every component to a star graph, in a number of iterations that grows with the logarithm of its size.
    """
    links = _to_distinct_edges(
        edges.filter(F.col(left) != F.col(right)),
        F.greatest(left, right),
        F.least(left, right),
    )
    while not _is_star_forest(links):
        links = _small_star(_large_star(links))
    leaves_df = links.select(
        F.col("high").alias("node"), F.col("low").alias("component")
    )
    return leaves_df.unionByName(
        leaves_df.select(F.col("component").alias("node"), "component").distinct()
    )


def _to_distinct_edges(rows: DataFrame, high: Column, low: Column) -> DataFrame:
    return materialize(rows.select(high.alias("high"), low.alias("low")).distinct())


def _with_min_neighbour(links: DataFrame, endpoint_col: str) -> DataFrame:
    """Add ``lowest``, the minimum of the smaller neighbours of each edge's ``endpoint_col`` node."""
    min_neighbours_df = links.groupBy(F.col("high").alias("node")).agg(
        F.min("low").alias("lowest")
    )
    return join_lookup(
        links,
        inherit_size_bound(
            links, min_neighbours_df.withColumnRenamed("node", endpoint_col)
        ),
        [endpoint_col],
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Connect every node's larger neighbours to the minimum of the node and its neighbours."""
    return _to_distinct_edges(
        _with_min_neighbour(links, "low"), F.col("high"), F.coalesce("lowest", "low")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the smallest of them."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return _to_distinct_edges(
        _with_min_neighbour(links, "high"), new_high, F.col("lowest")
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has degree 1."""
    endpoints_df = links.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("links")
    )
    return degrees_df.filter((F.col("is_high") == 1) & (F.col("links") > 1)).isEmpty()


def count_partners(memberships_df: DataFrame, group: str, member: str) -> DataFrame:
    """For each member, return ``partners``, the exact number of other members that share a group with it.

    ``memberships_df`` must be checkpointed and deduplicated. Self-joining a large group would be quadratic, so members
    of the same set of large groups are collapsed into one weighted equivalence *class*, identified by a 128-bit digest
    of those groups. Each partner is then counted under the first case that applies:

    1. It is in the member's largest group (``home``). The count is derived from that group's size.
    2. It is in another of the member's large groups. The count is the total weight of the co-occurring classes.
    3. It is in one of the member's small groups. Only these pairs are enumerated.
    """
    rows = memberships_df.select(
        F.col(group).alias("group"), F.col(member).alias("member")
    )
    group_sizes_df = materialize(rows.groupBy("group").agg(F.count("*").alias("size")))
    with_size_df = materialize(join_lookup(rows, group_sizes_df, ["group"]))
    is_large = F.col("size") > _SMALL_GROUP_SIZE
    digest = F.concat_ws(
        " ",
        *(
            F.bit_xor(F.when(is_large, F.xxhash64(F.lit(seed), "group")))
            for seed in (0, 1)
        ),
    )
    largest_group = F.max(F.when(is_large, F.struct("size", "group")))
    members_df = materialize(
        with_size_df.groupBy("member").agg(
            digest.alias("class"),
            largest_group["group"].alias("home"),
            largest_group["size"].alias("at_home"),
        )
    )
    with_class_df = materialize(join_lookup(with_size_df, members_df, ["member"]))
    classes = materialize(
        with_class_df.filter(is_large)
        .groupBy("group", "class", "home")
        .agg(F.count("*").alias("weight"))
    )
    group_classes_df = classes.select(
        F.col("group").alias("home"), F.col("class").alias("other_class")
    )

    def exclude_largest_group_pairs(pairs_df: DataFrame) -> DataFrame:
        return materialize(
            join_lookup(
                materialize(pairs_df.distinct()),
                group_classes_df,
                ["home", "other_class"],
                "left_anti",
            )
        )

    class_pairs_df = exclude_largest_group_pairs(class_meetings(classes))
    small_groups_df = with_class_df.filter(~is_large).select(
        "group", "member", "class", "home"
    )
    member_pairs_df = small_groups_df.join(
        small_groups_df.drop("home").toDF("group", "other", "other_class"), "group"
    ).drop("group")
    candidate_pairs_df = exclude_largest_group_pairs(
        member_pairs_df.filter(F.col("member") != F.col("other"))
    )
    small_only_pairs_df = join_lookup(
        candidate_pairs_df,
        class_pairs_df.select("class", "other_class"),
        ["class", "other_class"],
        "left_anti",
    )

    partner_count = (
        F.zeroifnull(F.col("at_home") - 1)
        + F.zeroifnull("met")
        + F.zeroifnull("listed")
    )
    return (
        join_lookup(
            members_df,
            materialize(
                class_pairs_df.groupBy("class").agg(F.sum("weight").alias("met"))
            ),
            ["class"],
        )
        .join(
            small_only_pairs_df.groupBy("member").agg(F.count("*").alias("listed")),
            "member",
            "left",
        )
        .select(F.col("member").alias(member), partner_count.alias("partners"))
    )


def class_meetings(classes: DataFrame) -> DataFrame:
    """Pair each ``class`` with every ``other_class`` and its ``weight`` in the class's groups other than ``home``."""
    block_counts_df = classes.groupBy("group").agg(
        F.ceil(F.count("*") / _CLASSES_PER_BLOCK).alias("blocks")
    )
    with_blocks_df = join_lookup(classes, materialize(block_counts_df), ["group"])
    salted_df = with_blocks_df.filter(F.col("group") != F.col("home")).select(
        "group",
        F.pmod(F.xxhash64("class"), F.col("blocks")).alias("block"),
        "class",
        "home",
    )
    exploded_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    replicated_df = with_blocks_df.select(
        "group", exploded_block, F.col("class").alias("other_class"), "weight"
    )
    return salted_df.join(replicated_df.hint("merge"), ["group", "block"]).drop(
        "group", "block"
    )
