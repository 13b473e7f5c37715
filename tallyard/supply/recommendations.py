"""Recommend the parts that a project is likely to need next.

A project is described by traits (features): the suppliers it orders from and its most frequently ordered part. The
model counts how often each part co-occurs with each trait. A part's score is the weighted sum of its counts over the
project's traits. Tied and unscored parts are ordered by popularity.

The result is exact, but avoids joining a popular trait's entire affinity list to all of its projects. As in the
threshold algorithm of Fagin, Lotem and Naor (2001), each project scans its traits' lists from the top, to increasing
depths, until the remaining entries cannot change its recommendations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_and,
    ceil,
    col,
    collect_list,
    concat,
    count,
    desc,
    exp,
    explode,
    lit,
    max_by,
    nth_value,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyard.functions.logic import is_true, all_not_null
from tallyard.functions.numbers import sum_or_zero
from tallyard.operators.joins import find_shared_items, skew_join, union_all
from tallyard.operators.keys import MAX_PLACES, top_n_per_key
from tallyard.operators.ordering import OrderedGroups, add_row_numbers
from tallyard.session import get_max_group_rows
from tallyard.sources.scratch import materialize, materialize_with_count, release

# A supplier trait's strength approaches 1 once the project's order count with it is several times this value.
_REPEAT_ORDER_THRESHOLD = 3
_LEAD_PART_STRENGTH = 0.3
# Weights are scaled to integers so sums do not depend on addition order, which keeps ties and rankings deterministic.
_WEIGHT_SCALE = 10**9
_SLICE_GROWTH_FACTOR = 8

_PROJECT_PART_KEY = ("jno", "pno")


@dataclass(frozen=True)
class PartRecommender:
    """A fitted model. Recommendations are rows of ``jno``, ``pno`` and ``place``, and exclude already ordered parts.

    ``traits`` holds the ``weight`` of each project's traits. ``affinities`` holds each trait's parts with their
    co-occurrence ``count``, their overall popularity ``rank``, and their ``position`` in the trait's list.
    """

    known: DataFrame
    traits: DataFrame
    affinities: DataFrame
    popular: DataFrame
    places: int

    @classmethod
    def fit(cls, orders: DataFrame, places: int) -> PartRecommender:
        """Fit the model to the number of ``orders`` per project, part and supplier. Only the supplier may be null."""
        orders = materialize(orders.select("jno", "pno", "sno", "orders"))
        known_parts = materialize(
            orders.groupBy(*_PROJECT_PART_KEY).agg(F.sum("orders").alias("orders"))
        )
        ranking = add_row_numbers(
            known_parts.groupBy("pno").count(), [desc("count"), "pno"], "rank"
        ).select("pno", "rank")

        supplier_orders = orders.filter(all_not_null("sno")).withColumn(
            "trait", concat(lit("supplier "), "sno")
        )
        top_part_trait = concat(lit("part "), max_by("pno", struct("orders", "pno")))
        top_parts = materialize(
            known_parts.groupBy("jno").agg(top_part_trait.alias("trait"))
        )
        supplier_strengths = supplier_orders.groupBy("jno", "trait").agg(
            (1 - exp(-F.sum("orders") / _REPEAT_ORDER_THRESHOLD)).alias("strength")
        )
        strengths = supplier_strengths.unionByName(
            top_parts.withColumn("strength", lit(_LEAD_PART_STRENGTH))
        )
        with_project_counts = skew_join(
            strengths,
            strengths.groupBy("trait").agg(count("*").alias("projects")),
            "trait",
        )
        weight = ceil(col("strength") * _WEIGHT_SCALE / (col("projects") + 1))
        traits = materialize(
            with_project_counts.select("jno", "trait", weight.alias("weight"))
        )

        cooccurrences = (
            union_all([supplier_orders, skew_join(known_parts, top_parts, "jno")])
            .groupBy("trait", "pno")
            .count()
        )
        cooccurrences = materialize(
            skew_join(cooccurrences, ranking, "pno").withColumn("fewer", -col("count"))
        )
        affinities = (
            OrderedGroups.of(cooccurrences, "trait", ["fewer", "rank"])
            .running_count("position")
            .frame()
        )
        popular_parts = materialize(
            _get_popular_unseen_parts(known_parts, ranking, places)
        )
        return cls(
            known_parts,
            traits,
            materialize(affinities.drop("fewer")),
            popular_parts,
            places,
        )

    def suggestions(self) -> DataFrame:
        """Return the top ``places`` recommended parts for each project."""
        candidate_dfs = []
        pending_traits = self.traits
        has_pending = True
        depth = 2 * self.places
        while has_pending:
            scored_df, bounds = self._read_down_to(depth, pending_traits)
            with_bounds = skew_join(scored_df, bounds.filter("settled"), "jno")
            max_gain = col("unread") - col("ruled_out")
            viable_df = with_bounds.filter(
                ~is_true(col("score") + max_gain < col("last_place.score"))
            )
            candidate_dfs.append(
                materialize(
                    viable_df.select(
                        *_PROJECT_PART_KEY,
                        "rank",
                        "score",
                        (max_gain > 0).alias("partial"),
                    )
                )
            )
            pending_traits, has_pending = materialize_with_count(
                skew_join(pending_traits, bounds.filter("settled"), "jno", "anti")
            )
            release(scored_df, bounds)
            depth *= _SLICE_GROWTH_FACTOR

        partially_scored = (
            union_all(candidate_dfs).filter("partial").select(*_PROJECT_PART_KEY)
        )
        shared_traits = find_shared_items(
            partially_scored,
            self.traits.drop("weight"),
            self.affinities.select("pno", "trait"),
            *_PROJECT_PART_KEY,
        )
        weighted_traits = skew_join(
            materialize(shared_traits), self.traits, ["jno", "trait"]
        )
        contributions = skew_join(weighted_traits, self.affinities, ["trait", "pno"])
        exact_scores = contributions.groupBy(*_PROJECT_PART_KEY, "rank").agg(
            F.sum(col("weight") * col("count")).alias("score")
        )
        # A part appears at most once per source, so the top ``row_limit`` rows hold the best parts and need only one shuffle.
        sources = [union_all(candidate_dfs), exact_scores, self.popular]
        sort_order = (desc("score"), "rank")
        top_rows = union_all(sources)
        row_limit = len(sources) * self.places
        if row_limit <= MAX_PLACES:
            top_rows = top_n_per_key(top_rows, "jno", row_limit, *sort_order)
        candidates = top_rows.groupBy(*_PROJECT_PART_KEY, "rank").agg(
            F.max("score").alias("score")
        )
        return top_n_per_key(candidates, "jno", self.places, *sort_order).select(
            *_PROJECT_PART_KEY, "place"
        )

    def _read_down_to(
        self, depth: int, traits: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Scan the first ``depth`` entries of each trait's list and return scored candidates and per-project bounds.

        ``unread`` is an upper bound on the score a part can gain from the unscanned entries of a project's lists, and
        ``ruled_out`` is the share of that bound from lists in which the part has already appeared. A project is
        ``settled`` once no unscanned part can reach ``last_place``, its current top-N cutoff.
        """
        next_entries = self.affinities.filter(col("position") == depth + 1).select(
            "trait", "count", "rank"
        )
        traits = skew_join(
            traits,
            next_entries.toDF("trait", "next_count", "next_rank"),
            "trait",
            "left",
        )
        traits = materialize(
            traits.withColumn("at_most", col("weight") * col("next_count"))
        )
        num_buckets = ceil(
            count("*") * depth / get_max_group_rows(traits.sparkSession)
        ).alias("heaps")
        bound_aggs = sum_or_zero("at_most").alias("unread"), F.max("next_rank").alias(
            "next_rank"
        )
        bounds = materialize(traits.groupBy("jno").agg(*bound_aggs, num_buckets))
        traits_with_bounds = skew_join(traits, bounds.drop("next_rank"), "jno")
        contributions = skew_join(
            traits_with_bounds,
            self.affinities.filter(col("position") <= depth),
            "trait",
        )
        contribution = (col("weight") * col("count")).alias("vote")
        scored_df = materialize(
            self._tally(
                contributions.select(
                    *_PROJECT_PART_KEY,
                    "rank",
                    contribution,
                    "at_most",
                    "unread",
                    "heaps",
                ),
                bounds,
            )
        )

        cutoff_rows = top_n_per_key(
            scored_df, "jno", self.places, desc("score"), "rank"
        ).filter(col("place") == self.places)
        cutoffs = cutoff_rows.select(
            "jno", struct("score", (-col("rank")).alias("favour")).alias("last_place")
        )
        # To reach the upper bound, a part must tie with the next entry of every list, so it cannot outrank any of them.
        unscanned_bound = struct(
            col("unread").alias("score"), (-col("next_rank")).alias("favour")
        )
        is_settled = (col("unread") == 0) | is_true(col("last_place") > unscanned_bound)
        return scored_df, materialize(
            bounds.join(cutoffs, "jno", "left").withColumn("settled", is_settled)
        )

    def _tally(self, contributions: DataFrame, projects: DataFrame) -> DataFrame:
        """Compute ``score`` and ``ruled_out`` in one shuffle for each new part that can still reach the top N.

        Each project's parts are hashed into ``heaps`` buckets; only large projects have more than one. A part that
        cannot reach the top N within its bucket cannot reach the project's top N either, so it is pruned.
        """
        bucket_keys = ["jno", "heap"]
        known_parts = skew_join(
            self.known.select(*_PROJECT_PART_KEY),
            projects.select("jno", "heaps"),
            "jno",
        )
        bucketed_df = (
            union_all([contributions, known_parts])
            .withColumn("heap", pmod(xxhash64("pno"), "heaps"))
            .drop("heaps")
        )
        part_scores = (
            bucketed_df.repartition(*bucket_keys)
            .groupBy(*bucket_keys, "pno")
            .agg(
                F.sum("vote").alias("score"),
                sum_or_zero("at_most").alias("ruled_out"),
                *(F.max(column).alias(column) for column in ("rank", "unread")),
                bool_and(all_not_null("vote")).alias("unknown"),
            )
        )
        running_window = (
            Window.partitionBy(*bucket_keys)
            .orderBy(desc("score"))
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        part_scores = part_scores.filter(col("unknown")).withColumn(
            "to_reach", nth_value("score", self.places).over(running_window)
        )
        is_below_cutoff = is_true(
            col("score") + col("unread") - col("ruled_out") < col("to_reach")
        )
        return part_scores.filter(~is_below_cutoff).select(
            *_PROJECT_PART_KEY, "rank", "score", "ruled_out"
        )


def _get_popular_unseen_parts(
    known_parts: DataFrame, ranking: DataFrame, places: int
) -> DataFrame:
    """Return the most popular parts that each project has not ordered yet.

    For nearly every project they lie in a short head of the ranking, which is available to every task. The remaining
    projects fall back to searching the full ranking.
    """
    head_size = _SLICE_GROWTH_FACTOR * places
    ranked_part = struct("rank", "pno")
    head = (
        ranking.filter(col("rank") <= head_size)
        .agg(sort_array(collect_list(ranked_part)))
        .scalar()
    )
    known_in_head = known_parts.withColumn(
        "pno", when(array_contains(head["pno"], col("pno")), col("pno"))
    )
    known_by_project = materialize(
        known_in_head.groupBy("jno").agg(collect_list("pno").alias("taken"))
    )
    fits_in_head = size("taken") + places <= head_size
    unseen_parts = F.filter(
        "head", lambda entry: ~array_contains("taken", entry["pno"])
    )
    head_results = (
        known_by_project.filter(fits_in_head)
        .withColumn("head", head)
        .select("jno", posexplode(F.slice(unseen_parts, 1, places)))
    )
    fallback_known_parts = materialize(
        skew_join(known_parts, known_by_project.filter(~fits_in_head), "jno", "semi")
    )
    fallback_results = _find_unseen_parts_in_ranking(
        fallback_known_parts, ranking, places
    )
    return head_results.select(
        "jno", "col.*", (col("pos") + 1).alias("place")
    ).unionByName(fallback_results)


def _find_unseen_parts_in_ranking(
    known_parts: DataFrame, ranking: DataFrame, places: int
) -> DataFrame:
    """Return the top-ranked parts that each project has not ordered, regardless of how many it has ordered.

    For a project with n known parts, they lie within the first n + ``places`` ranks. Numbering its known parts
    generates those ranks without any single task having to build the whole sequence.
    """
    numbered_df = (
        OrderedGroups.of(known_parts.select("jno", "pno"), "jno", "pno")
        .running_count("nth")
        .frame()
    )
    last_rank = col("nth") + places
    ranks = sequence(when(col("nth") == 1, 1).otherwise(last_rank), last_rank)
    candidates = skew_join(
        numbered_df.select("jno", explode(ranks).alias("rank")), ranking, "rank"
    )
    return top_n_per_key(
        skew_join(candidates, known_parts, ["jno", "pno"], "anti"),
        "jno",
        places,
        "rank",
    )
