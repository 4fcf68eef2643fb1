"""Exact ``DotSearch`` results for queries that read a few long posting lists over the same items.

Prefix pruning works poorly on such lists, since the best item overall may not be near the top of
any of them. Instead, items are sorted along a Z-order curve over their values, and consecutive runs
form a tree of bounding boxes. Each box stores its min and max value per list, as in block-max indexes
(Ding and Suel, 2011), and a *radius*, the maximum item norm. These bound every score in the box.

Items in a query's short lists are scored directly. The rest are found in two tree traversals: a beam
search over the most promising boxes gives an initial top k, then a branch-and-bound pass visits
every box that could still improve on the k-th result.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.functions.numbers import zero_if_null
from shelfrank.plans.dot_search import DotSearch
from shelfrank.plans.lineage import MeasuredFrame, checkpointed, materialize
from shelfrank.plans.ordering import top_per_group, with_index
from shelfrank.plans.parallel import union_all
from shelfrank.plans.settings import task_count
from shelfrank.plans.skew import lookup_join

# Each box contains 2 ** 3 child boxes or items.
_FANOUT_BITS = 3
# The Z-order value must fit in a long. Additional lists share axes, which loosens the bounds but keeps them valid.
_AXES, _AXIS_BITS = 6, 10
# Floating-point tolerance: bounds and scores sum their terms in different orders.
_MARGIN = 1e-12


class BoxSearch:
    """Bounding-box tree over the posting lists of ``search`` whose keys are in ``long_lists``."""

    def __init__(self, search: DotSearch, long_lists: DataFrame):
        self._search = search
        self._query = list(search.query)
        self._key = list(search.key)
        self._lists = materialize(with_index(long_lists, self._key, "axis"))
        entries = lookup_join(search.postings, self._lists, self._key)
        positions = materialize(_assign_z_order(entries))
        self._entries = materialize(
            lookup_join(entries, positions.select("item", "place"), "item")
        )
        self._height = max(1, (positions.rows.bit_length() - 1) // _FANOUT_BITS)
        self._boxes = materialize(self._tree(positions.frame))

    def top(self, probes: DataFrame, k: int) -> DataFrame:
        """Return the top ``k`` items per query, with the same columns and ordering as ``DotSearch.top``."""
        join_keys = [*self._query, "item"]
        probes = probes.select(*self._query, *self._key, "coefficient")
        norm = F.sqrt(
            F.sum(F.col("coefficient") ** 2).over(Window.partitionBy(*self._query))
        )
        long_probes = materialize(
            lookup_join(probes, self._lists, self._key, "left_semi").withColumn(
                "norm", norm
            )
        )
        short_matches = self._met_in_short_lists(probes)
        short_top_k = checkpointed(
            self._best(self._completed(short_matches, long_probes), k)
        )

        def search_tree(select_boxes: Callable[[DataFrame], DataFrame]) -> DataFrame:
            candidates = self._descend(long_probes, select_boxes).join(
                short_matches.select(*join_keys).for_join(), join_keys, "left_anti"
            )
            return self._best(
                union_all([short_top_k.select(candidates.columns), candidates]), k
            )

        initial_top_k = search_tree(
            lambda boxes: top_per_group(boxes, self._query, self._order, k + 1)
        )
        kth_results = initial_top_k.where(F.col("position") == k)
        thresholds = materialize(
            kth_results.select(
                *self._query, self._level.alias("floor"), F.col("item").alias("last")
            )
        )
        wins_tie = (self._level == F.col("floor")) & (F.col("item") <= F.col("last"))
        meets_threshold = F.isnull("last") | (self._level > F.col("floor")) | wins_tie
        return search_tree(
            lambda boxes: lookup_join(boxes, thresholds, self._query, "left").where(
                meets_threshold
            )
        )

    @property
    def _level(self) -> Column:
        return F.coalesce(self._search.compare("score"), F.lit(-math.inf))

    @property
    def _order(self) -> list[Column | str]:
        return [self._level.desc(), "item"]

    def _tree(self, positions: DataFrame) -> DataFrame:
        """Compute the parent, radius, minimum item id and value range per posting list, level and box."""
        box_keys = ["level", "box"]
        level = F.col("level")
        boosted_value = _boosted_value()

        def explode_levels(df: DataFrame) -> DataFrame:
            levels = F.explode(F.sequence(F.lit(1), F.lit(self._height)))
            return df.withColumn("level", levels).withColumns(
                {"box": _box_id(level), "parent": _box_id(level + 1)}
            )

        box_stats = (
            explode_levels(positions)
            .groupBy(*box_keys)
            .agg(F.count("*").alias("items"), F.max("norm").alias("radius"))
        )
        ranges = materialize(
            explode_levels(self._entries.frame)
            .groupBy(*self._key, *box_keys, "parent")
            .agg(
                F.min(boosted_value).alias("low"),
                F.max(boosted_value).alias("high"),
                F.count(boosted_value).alias("values"),
                F.min("item").alias("item"),
            )
        )
        # An item missing from a list has an implicit value of 0, so the range must include 0.
        implicit_zero = F.when(F.col("values").between(1, F.col("items") - 1), 0.0)
        widened = {
            "low": F.least("low", implicit_zero),
            "high": F.greatest("high", implicit_zero),
        }
        return (
            lookup_join(ranges, materialize(box_stats), box_keys)
            .withColumns(widened)
            .drop("values", "items")
        )

    def _met_in_short_lists(self, probes: DataFrame) -> MeasuredFrame:
        short_postings = materialize(
            lookup_join(self._search.postings, self._lists, self._key, "left_anti")
        )
        return materialize(
            self._added(_with_term(lookup_join(probes, short_postings, self._key)))
        )

    def _completed(
        self, short_matches: MeasuredFrame, long_probes: MeasuredFrame
    ) -> DataFrame:
        lookups = lookup_join(
            short_matches.select(*self._query, "item"), long_probes, self._query
        )
        return self._added(
            union_all(
                [
                    short_matches.frame,
                    _with_term(
                        lookup_join(lookups, self._entries, [*self._key, "item"])
                    ),
                ]
            )
        )

    def _descend(
        self, probes: MeasuredFrame, select_boxes: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return the items in the boxes that ``select_boxes`` keeps at every level, with their ``dot`` over long lists.

        ``select_boxes`` receives each box with an upper bound on its ``score`` and its minimum ``item``.
        """
        frontier = materialize(
            probes.frame.select(
                *self._query, F.lit(0).cast("long").alias("parent")
            ).distinct()
        )
        for level in range(self._height, 0, -1):
            box_bounds = (
                self._opened(
                    frontier, probes, self._boxes.where(F.col("level") == level)
                )
                .groupBy(*self._query, "box")
                .agg(_score_upper_bound().alias("score"), F.min("item").alias("item"))
            )
            frontier = materialize(
                select_boxes(box_bounds).select(
                    *self._query, F.col("box").alias("parent")
                )
            )
        items = self._entries.select(
            *self._key, "item", "value", "boost", _box_id(F.lit(1)).alias("parent")
        )
        return self._added(_with_term(self._opened(frontier, probes, items)))

    def _opened(
        self, frontier: MeasuredFrame, probes: MeasuredFrame, children: MeasuredFrame
    ) -> DataFrame:
        """Expand each query's ``frontier`` boxes into their ``children`` in each list the query probes."""
        num_tasks = task_count(
            frontier.frame.sparkSession, (frontier.rows << _FANOUT_BITS) * _AXES
        )
        repartitioned = frontier.frame.repartition(num_tasks, *self._query, "parent")
        return lookup_join(
            lookup_join(repartitioned, probes, self._query),
            children,
            [*self._key, "parent"],
        )

    def _added(self, terms: DataFrame) -> DataFrame:
        return terms.groupBy(*self._query, "item").agg(
            F.sum("dot").alias("dot"), F.max("boost").alias("boost")
        )

    def _best(self, candidates: DataFrame, k: int) -> DataFrame:
        eligible = candidates.join(
            self._search.excluded.for_join(), [*self._query, "item"], "left_anti"
        )
        scored = eligible.withColumn("score", F.col("dot") * F.col("boost"))
        ranked = top_per_group(scored, self._query, self._order, k)
        return ranked.select(*self._query, "position", "item", "dot", "boost", "score")


def _score_upper_bound() -> Column:
    """Return the tighter of two upper bounds, aggregated over a query's lists in one box.

    The corner bound is the score at the box's best corner. The sphere bound is the score at the box's
    radius in the query's direction, minus a penalty for the squared distance from that point to the box.
    """
    coefficient, low, high, radius = map(
        F.col, ("coefficient", "low", "high", "radius")
    )
    corner_bound = F.sum(F.greatest(coefficient * low, coefficient * high))
    optimum = F.try_divide(coefficient * radius, F.col("norm"))
    distance = F.try_divide(
        F.greatest(low - optimum, optimum - high, F.lit(0.0)), radius
    )
    max_score = F.max(F.col("norm") * radius)
    sphere_bound = max_score * (1 - F.sum(distance * distance) / 2)
    return F.when(
        corner_bound.isNotNull(),
        F.least(
            corner_bound + F.abs(corner_bound) * _MARGIN,
            sphere_bound + max_score * _MARGIN,
        ),
    )


def _assign_z_order(entries: DataFrame) -> DataFrame:
    """Compute each item's ``norm`` and its Z-order index, ``place``, by interleaving the bits of its values."""
    axes = [f"axis_{i}" for i in range(_AXES)]
    coordinates = [
        zero_if_null(F.sum(F.when(F.col("axis") % _AXES == i, _boosted_value())))
        for i in range(_AXES)
    ]
    points = materialize(
        entries.groupBy("item")
        .agg(F.sqrt(F.sum(_boosted_value() ** 2)), *coordinates)
        .toDF("item", "norm", *axes),
        low=zero_if_null(F.min(F.least(*axes))),
        high=zero_if_null(F.max(F.greatest(*axes))),
    )
    low = points.metrics["low"]
    high = points.metrics["high"]
    scale = (2**_AXIS_BITS - 1) / (high - low or 1)
    quantized = points.frame.withColumns(
        {axis: F.floor((F.col(axis) - low) * scale) for axis in axes}
    )
    bits = [
        f"shiftright({axis}, {bit}) & 1" for bit in range(_AXIS_BITS) for axis in axes
    ]
    z_value = F.expr(
        " | ".join(f"shiftleft({bit}, {shift})" for shift, bit in enumerate(bits))
    )
    return with_index(
        quantized.select("item", "norm", z_value.alias("curve")),
        ["curve", "item"],
        "place",
    ).drop("curve")


def _box_id(level: Column) -> Column:
    return F.call_function("shiftright", F.col("place"), level * _FANOUT_BITS)


def _boosted_value() -> Column:
    return F.col("value") * F.col("boost")


def _with_term(entries: DataFrame) -> DataFrame:
    return entries.withColumn("dot", F.col("coefficient") * F.col("value"))
