"""Frequent itemset mining, for example to find products bought by the same customers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.frames import union_by_name
from clicktide.operators.joins import join_lookup
from clicktide.operators.running import RunningAggregate, with_running
from clicktide.storage.scratch import materialize

ITEMS_PER_TASK = 500


class FrequentItemsets:
    """Find the exact itemsets that occur in at least `min_shared` groups.

    `memberships` has the columns `group` and `item`. A full self-join is quadratic in group size,
    and one crawler's basket can span the catalogue, so candidates come from prefix filtering.
    Each item's prefix excludes its `min_shared - 1` largest groups, which form its suffix. A
    qualifying pair is still generated by its smallest common group, while the largest groups
    generate no pairs. Suffix groups are then checked for the candidate pairs only.

    `min_percent` also sets a minimum Jaccard similarity for pairs, as a percentage. Each item must
    then share at least that percentage of its own groups, which shortens its prefix accordingly.
    """

    def __init__(
        self, memberships: DataFrame, min_shared: int = 2, min_percent: int = 0
    ):
        if min_shared < 2:
            raise ValueError("min_shared must be at least 2")
        self.min_shared = min_shared
        self.min_percent = min_percent
        memberships = materialize(
            memberships.select("group", "item").distinct(), "memberships"
        )
        item_counts = memberships.groupBy("item").agg(F.count("*").alias("groups"))
        # IDs increase with frequency, so itemsets grow from their rarest item and add hot items last.
        sorted_items = item_counts.orderBy("groups", "item")
        self.items = materialize(
            sorted_items.withColumn("id", F.monotonically_increasing_id()), "ids"
        )

        frequent_items = self.items.filter(F.col("groups") >= min_shared)
        self._sizes = memberships.groupBy("group").agg(F.count("*").alias("size"))
        members = join_lookup(
            join_lookup(memberships, frequent_items, ["item"], "inner"),
            self._sizes,
            ["group"],
        )
        members = materialize(members.filter(F.col("size") > 1).drop("item"), "members")
        descending_rank = RunningAggregate(F.sum, F.lit(1), backward=True)
        min_overlap = F.expr(
            f"greatest({min_shared}, (groups * {min_percent} + 99) div 100)"
        )
        ranked = with_running(members, ["id"], ["size", "group"], place=descending_rank)
        self._members = materialize(
            ranked.withColumn("sits_out", F.col("place") < min_overlap), "ranks"
        )

    def candidates(self) -> DataFrame:
        """Return candidate pairs `a < b`, with one row per `group` in both items' prefixes."""
        cutoffs = (
            self._members.filter("sits_out")
            .groupBy("id")
            .agg(
                F.min(F.struct("size", "group")).alias("cut"),
                F.count("*").alias("sat_out"),
            )
        )
        prefix_members = join_lookup(
            self._members.filter(~F.col("sits_out")), cutoffs, ["id"]
        )

        # Salt the remaining large groups to distribute their self-join across tasks.
        num_salts = F.ceil(F.col("size") / ITEMS_PER_TASK)
        item_struct = F.struct("cut", "id", "sat_out", "groups")
        salt = F.pmod(F.hash("id"), num_salts)
        all_salts = F.sequence(F.lit(0), num_salts - 1)
        left = prefix_members.select(
            "group", salt.alias("tile"), item_struct.alias("x")
        )
        right = prefix_members.select(
            "group", F.explode(all_salts).alias("tile"), item_struct.alias("y")
        )
        pair_filter = f"x.id < y.id AND x.groups * 100 >= y.groups * {self.min_percent}"
        return (
            left.join(right, ["group", "tile"])
            .filter(pair_filter)
            .selectExpr(
                "x.id AS a",
                "y.id AS b",
                "group",
                "x.groups + y.groups AS both_groups",
                "least(x, y).id AS lower",
                "least(x, y).sat_out AS sat_out",
            )
        )

    def _meetings(self) -> DataFrame:
        """Return one row per common `group` for the candidate pairs `a < b` that may qualify."""
        candidates = materialize(self.candidates(), "candidates")

        # Any common group not yet found is in the suffix of the item with the lower cutoff.
        pair_counts = candidates.groupBy(
            "a", "b", "both_groups", "lower", "sat_out"
        ).count()
        viable_pairs = pair_counts.filter(
            self._is_enough("count + sat_out", "both_groups")
        )
        suffix_members = self._members.filter("sits_out").select(
            F.col("id").alias("lower"), "group"
        )
        suffix_candidates = join_lookup(
            viable_pairs, suffix_members, ["lower"], "inner"
        ).selectExpr("a", "b", "group", "if(lower = a, b, a) AS id")
        suffix_matches = suffix_candidates.join(
            self._members, ["id", "group"], "left_semi"
        )
        return union_by_name(candidates, suffix_matches).select("a", "b", "group")

    def _is_enough(self, overlap_expr: str, support_sum_expr: str) -> str:
        return f"({overlap_expr}) * {100 + self.min_percent} >= ({support_sum_expr}) * {self.min_percent}"

    def group_count(self) -> int:
        """Return the total number of groups, regardless of size."""
        return self._sizes.count()

    def pairs(self) -> DataFrame:
        """Return pairs `item_a < item_b` with each item's group count and their `shared` count."""
        pair_counts = (
            self._meetings().groupBy("a", "b").agg(F.count("*").alias("shared"))
        )
        pairs = pair_counts.filter(F.col("shared") >= self.min_shared)
        for side in ("a", "b"):
            item_info = F.struct("item", "groups").alias(f"about_{side}")
            pairs = join_lookup(
                pairs, self.items.select(F.col("id").alias(side), item_info), [side]
            )
        first = F.least("about_a", "about_b")
        second = F.greatest("about_a", "about_b")
        return pairs.filter(
            self._is_enough("shared", "about_a.groups + about_b.groups")
        ).select(
            first["item"].alias("item_a"),
            second["item"].alias("item_b"),
            first["groups"].alias("groups_a"),
            second["groups"].alias("groups_b"),
            "shared",
        )

    def sets(self) -> DataFrame:
        """Return frequent itemsets of size two or more: sorted `items` and support count `shared`.

        As in Apriori, only frequent itemsets are extended: two that occur in the same group and
        differ only in their last item are joined into an occurrence of an itemset one item larger.
        """
        if self.min_percent:
            raise ValueError("min_percent applies to pairs only")
        levels = [
            self._frequent(
                self._meetings().select(F.array("a", "b").alias("ids"), "group")
            )
        ]
        while not levels[-1].isEmpty():
            prefix = F.slice("ids", 1, F.size("ids") - 1).alias("stem")
            last_items = levels[-1].select(
                "group", prefix, F.element_at("ids", -1).alias("a")
            )
            candidates = (
                last_items.join(
                    last_items.withColumnRenamed("a", "b"), ["group", "stem"]
                )
                .filter(F.col("a") < F.col("b"))
                .select(F.concat("stem", F.array("a", "b")).alias("ids"), "group")
            )
            levels.append(self._frequent(candidates))

        itemsets = union_by_name(*levels).select("ids", "shared").distinct()
        exploded = join_lookup(
            itemsets.withColumn("id", F.explode("ids")), self.items, ["id"]
        )
        item_lists = exploded.groupBy("ids", "shared").agg(
            F.collect_list("item").alias("items")
        )
        return item_lists.select(F.sort_array("items").alias("items"), "shared")

    def _frequent(self, occurrences: DataFrame) -> DataFrame:
        support_counts = occurrences.groupBy("ids").agg(F.count("*").alias("shared"))
        frequent = support_counts.filter(F.col("shared") >= self.min_shared)
        return materialize(
            join_lookup(occurrences, frequent, ["ids"], "inner"), "occurrences"
        )
