"""Exact top-k of a sparse matrix product, without computing the whole product.

Each *query* has coefficients for some *keys*, and each key has a posting list of *items* with values::

    dot(query, item) = sum over keys of coefficient(query, key) * value(key, item)
    score            = dot * boost(item)

Joining the two tables directly is quadratic on a hot key: every buyer of a best seller is joined to
every neighbour of that best seller. The search below is a set-at-a-time form of the threshold
algorithm (Fagin, Lotem and Naor, "Optimal aggregation algorithms for middleware", 2001):

1. Read only a prefix of each list. The first unread entry is an upper bound (``ceiling``) on the rest,
   and a query's bounds sum to its ``tail``: the most that unread entries can add to a score.
2. Shortlist each query's candidates by their margin (``lead``) over those bounds.
3. Compute exact candidate scores with point lookups in the truncated lists.
4. Rank the candidates together with sentinel rows (``rival``) that bound all other items' scores.

A query whose top k contains no sentinel is proven exact. The others are retried with longer
prefixes, or with a full scan of their lists once that is cheaper.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.functions.numbers import significant, zero_if_null
from shelfrank.plans.lineage import MeasuredFrame, checkpointed, materialize
from shelfrank.plans.ordering import top_per_group
from shelfrank.plans.parallel import union_all
from shelfrank.plans.settings import PRUNING_GAIN, TILE_ROWS, task_count
from shelfrank.plans.skew import ShardedGroups, lookup_join, point_lookup

_DEPTH_GROWTH, _SLACK_GROWTH = 8, 4
# Tolerance for the error introduced by sorting the shortlist on rounded values.
_ROUNDING_MARGIN = 2e-8
# Postings that agree to this many digits differ only by floating-point noise.
_SIGNIFICANT_DIGITS = 13


@dataclass(frozen=True)
class DotSearch:
    """Top-k search over ``postings``, which has the ``key`` columns, ``item``, ``value`` and ``boost``.

    ``query`` names the columns that identify a query, and ``excluded`` contains the (query, ``item``)
    pairs to omit from the results. Query, key and item columns are never null. Null terms are
    skipped, and a score with only null terms is null and sorts last. Scores are ordered by
    ``compare``, and ties go to the lower item id.
    """

    postings: DataFrame
    query: Sequence[str]
    key: Sequence[str]
    excluded: MeasuredFrame
    compare: Callable[[str], Column] = significant

    def top(self, probes: DataFrame, depth: int, slack: int = 2) -> DataFrame:
        """Return the exact top-k items: query columns, position, item, dot, boost and score.

        ``probes`` contains the query and key columns, ``coefficient`` and the query's requested
        ``length`` (k). The first pass reads ``depth`` entries per list and shortlists ``slack``
        candidates per requested item; both affect only performance.
        """
        return _SearchPass(self, probes, depth, slack).exact()


class _SearchPass:
    """A single pass over the unresolved queries at a fixed depth."""

    def __init__(
        self,
        search: DotSearch,
        probes: DataFrame,
        depth: int,
        slack: int,
        sizes: DataFrame | None = None,
    ):
        self.search = search
        self.depth = depth
        self.slack = slack
        self.spark = probes.sparkSession
        self.query = list(search.query)
        # A negative coefficient reads its list in reverse order, so the sign is part of the list id.
        self.list_id = [*search.key, "sign"]
        self.result = [*self.query, "position", "item", "dot", "boost", "score"]

        sign = zero_if_null(F.signum("coefficient")).cast("int")
        self.probes = materialize(
            probes.withColumn("sign", sign), longest=F.max("length")
        )
        self.longest = self.probes.metrics["longest"] or 0
        self.shortlist = slack * max(min(self.longest, depth // 2), 1)
        self.lists = self._wanted_lists(sizes)
        self.counts = {
            name: int(value or 0) for name, value in self.lists.metrics.items()
        }
        self.prunes = self.counts["largest"] > depth and self.counts[
            "saving"
        ] > PRUNING_GAIN.of(self.spark)
        self.work = self.counts["head_work" if self.prunes else "full_work"]
        self.read = F.least("size", F.lit(depth)) if self.prunes else F.col("size")
        self.chunks = F.ceil(self.read / TILE_ROWS.of(self.spark))

    def exact(self) -> DataFrame:
        if self.prunes:
            return self._completed(self._verified())
        # Packing a list is only worthwhile if it is read many times.
        rereads = self.work - self.counts["entries"]
        if self.probes.is_small and rereads <= PRUNING_GAIN.of(self.spark):
            matches = lookup_join(self.search.postings, self.probes, self.search.key)
            eligible = self._added(matches, dot=_term()).join(
                self.search.excluded.for_join(), [*self.query, "item"], "left_anti"
            )
            results = self._ranked(_with_score(eligible))
        else:
            results = self._summed(
                lambda df: self._ranked(_with_score(df)), dot=_term()
            )
        return checkpointed(results.select(*self.result))

    def _wanted_lists(self, sizes: DataFrame | None) -> MeasuredFrame:
        """Return the probed posting lists, with cost metrics for full and prefix scans."""
        if sizes is None:
            sizes = self.search.postings.groupBy(*self.search.key).agg(
                F.count("*").alias("size")
            )
        size = F.col("size")
        num_probes = F.col("count").cast("double")
        prefix_size = F.least(size, F.lit(self.depth))
        num_skipped = F.when(
            size > self.depth, size - self.depth - self.shortlist
        ).otherwise(0)
        return materialize(
            self.probes.frame.groupBy(*self.list_id)
            .count()
            .join(sizes, sizes.columns[:-1]),
            entries=F.sum(size),
            head_entries=F.sum(prefix_size),
            largest=F.max(size),
            most_readers=F.max(num_probes),
            full_work=F.sum(num_probes * size),
            head_work=F.sum(num_probes * prefix_size),
            saving=F.sum(num_probes * num_skipped - size),
        ).select(*self.list_id, "size")

    @cached_property
    def _packed(self) -> MeasuredFrame:
        """The scanned entries of each list, packed into arrays of bounded size that are cheap to shuffle.

        For a truncated list, one chunk records the first omitted item in ``first_cut``.
        """
        entry = F.struct("item", "value", "boost")
        chunk_keys = [*self.list_id, "chunk"]

        def pack_full_lists(df: DataFrame) -> DataFrame:
            return df.groupBy(*chunk_keys).agg(F.collect_list(entry).alias("entries"))

        def pack_prefixes(df: DataFrame) -> DataFrame:
            is_omitted = F.col("position") > self.depth
            chunks = (
                top_per_group(
                    df, self.list_id, [_level().desc(), "item"], self.depth + 1
                )
                .groupBy(*chunk_keys)
                .agg(
                    F.collect_list(F.when(~is_omitted, entry)).alias("entries"),
                    F.max(F.when(is_omitted, F.col("item"))).alias("first_cut"),
                    F.max(
                        F.when(is_omitted, F.greatest(_unit_contribution(), F.lit(0.0)))
                    ).alias("ceiling"),
                    F.max(
                        F.when(
                            F.col("position") > self.depth // 2, _unit_contribution()
                        )
                    ).alias("middle"),
                )
            )
            list_window = Window.partitionBy(*self.list_id)
            return chunks.withColumns(
                {c: F.max(c).over(list_window) for c in ("ceiling", "middle")}
            )

        entries = lookup_join(
            self.search.postings, self.lists, self.search.key
        ).withColumn("chunk", F.pmod(F.xxhash64("item"), self.chunks))
        list_groups = ShardedGroups.of(
            self.lists,
            *self.list_id,
            weight=F.col("size"),
            largest=self.counts["largest"],
        )
        num_tasks = task_count(self.spark, self.counts["entries"])
        if not self.prunes:
            return materialize(list_groups.apply(entries, pack_full_lists, num_tasks))
        return materialize(
            list_groups.apply(entries, pack_prefixes, num_tasks),
            plateaus=F.count_if(_is_plateau()),
        )

    @cached_property
    def _cuts(self) -> MeasuredFrame:
        """The probes whose posting list was truncated.

        If the cutoff falls in a long run of equal values, ``step`` is the gap to the next lower value.
        Otherwise it is 0, which does not tighten the bound.
        """
        truncated = self._packed.where(F.col("first_cut").isNotNull())
        cutoffs = truncated.select(
            *self.list_id, "first_cut", "ceiling", F.lit(0.0).alias("step")
        )
        if self._packed.metrics["plateaus"]:
            plateaus = truncated.where(_is_plateau()).select(*self.list_id, "ceiling")
            lower_value = F.when(
                _level() < significant("ceiling", _SIGNIFICANT_DIGITS),
                _unit_contribution(),
            )
            gaps = (
                lookup_join(
                    self.search.postings, materialize(plateaus.frame), self.search.key
                )
                .groupBy(*self.list_id)
                .agg(
                    F.min(F.col("ceiling") - F.greatest(lower_value, F.lit(0.0))).alias(
                        "step"
                    )
                )
            )
            with_gaps = cutoffs.frame.drop("step").join(gaps, self.list_id, "left")
            cutoffs = materialize(with_gaps.fillna(0.0, "step"))
        return materialize(lookup_join(self.probes, cutoffs, self.list_id))

    def _summed(
        self, select_items: Callable[[DataFrame], DataFrame], **terms: Column
    ) -> DataFrame:
        """Sum ``terms`` per query and item over the matching postings, then apply ``select_items``."""
        sized_probes = lookup_join(self.probes, self.lists, self.list_id)
        probe_chunks = sized_probes.withColumn(
            "chunk", F.explode(F.sequence(F.lit(0), self.chunks - 1))
        )
        exclusions = self.search.excluded.frame.withColumnRenamed("item", "barred")
        null_cols = [
            F.lit(None).cast("double").alias(name) for name in ("value", "boost")
        ]
        entries = F.coalesce(
            "entries", F.array(F.struct(F.col("barred").alias("item"), *null_cols))
        )

        def join_postings(df: DataFrame) -> DataFrame:
            return lookup_join(df, self._packed, [*self.list_id, "chunk"], "left")

        def aggregate_terms(df: DataFrame) -> DataFrame:
            matches = (join_postings(df) if self._packed.is_small else df).select(
                "*", F.inline(entries)
            )
            return select_items(
                self._added(matches.where(F.col("item").isNotNull()), **terms)
            )

        combined = union_all(
            [
                probe_chunks if self._packed.is_small else join_postings(probe_chunks),
                exclusions,
            ]
        )
        max_entries = self.counts["head_entries" if self.prunes else "entries"]
        query_groups = ShardedGroups.of(
            sized_probes, *self.query, weight=self.read, largest=max_entries
        )
        return query_groups.apply(
            combined, aggregate_terms, task_count(self.spark, self.work)
        )

    def _added(self, entries: DataFrame, **terms: Column) -> DataFrame:
        """Sum ``terms`` per query and item. An exclusion row's null length counts as 0 and drops the item."""
        aggregated = entries.groupBy(*self.query, "item").agg(
            F.min(zero_if_null("length")).alias("length"),
            F.max("boost").alias("boost"),
            *[F.sum(term).alias(name) for name, term in terms.items()],
        )
        return aggregated.where(F.col("length") > 0)

    def _verified(self) -> DataFrame:
        """Score the shortlisted candidates exactly and return the top k among them and the sentinel rows."""
        num_candidates = F.least(
            F.lit(self.shortlist), F.col("length").cast("long") * self.slack
        )
        ranked = materialize(self._leaders(num_candidates + 1))
        candidates = ranked.where(F.col("position") <= num_candidates)

        lookups = lookup_join(
            self._cuts, candidates.select(*self.query, "item"), self.query
        ).select(*dict.fromkeys([*self.query, *self.search.key]), "item", "coefficient")
        matches = point_lookup(
            materialize(lookups),
            self.search.postings,
            [*self.search.key, "item"],
            largest=self.counts["most_readers"],
        )
        dot_products = (
            union_all(
                [
                    candidates.frame,
                    matches.select(*self.query, "item", _term().alias("dot")),
                ]
            )
            .groupBy(*self.query, "item")
            .agg(
                *[F.max(c).alias(c) for c in ("length", "boost")],
                F.sum("dot").alias("dot"),
            )
        )
        sentinels = self._rivals(
            runner_up=ranked.where(F.col("position") > num_candidates)
        )
        return self._ranked(union_all([_with_score(dot_products), sentinels]))

    def _leaders(self, limit: Column) -> DataFrame:
        """Return each query's top ``limit`` items by ``lead``, with their ``dot`` over the fully scanned lists."""
        upper_bound = F.col("ceiling")
        excess = _unit_contribution() - zero_if_null(upper_bound)
        equals_bound = F.abs(excess) <= upper_bound * 10.0 ** (1 - _SIGNIFICANT_DIGITS)

        def select_candidates(df: DataFrame) -> DataFrame:
            # Items that might tie with an upper bound must be ordered by id, even if other terms lower their lead.
            lead = F.greatest("lead", F.when(F.col("in_cut_lists") > 0, 0.0))
            order = [self.search.compare("lead").desc(), "item"]
            ranked = top_per_group(
                df.withColumn("lead", lead), self.query, order, self.shortlist + 1
            )
            return ranked.where(F.col("position") <= limit).drop("in_cut_lists")

        return self._summed(
            select_candidates,
            dot=F.when(upper_bound.isNull(), _term()),
            lead=F.abs("coefficient") * F.when(equals_bound, 0.0).otherwise(excess),
            in_cut_lists=upper_bound.isNotNull().cast("int"),
        )

    def _tails(self) -> DataFrame:
        """Compute each query's ``tail`` bound and the minimum ``shortfall`` of an item below any list's bound."""
        weight = F.abs(zero_if_null("coefficient"))
        weighted_bound = weight * F.col("ceiling")
        return self._cuts.frame.groupBy(*self.query).agg(
            F.max("length").alias("length"),
            F.sum(weighted_bound).alias("tail"),
            F.min(F.when(weighted_bound > 0, weight * F.col("step"))).alias(
                "shortfall"
            ),
            F.min("first_cut").alias("first_cut"),
        )

    def _rivals(self, runner_up: MeasuredFrame) -> DataFrame:
        """Build three sentinel rows that bound all unverified items. A sentinel with a null item wins every tie.

        An item outside the prefixes either matches every upper bound, and then sorts no earlier than
        ``first_cut``, or scores lower. An item left off the shortlist has at most the runner-up's
        ``lead``, and sorts after it if both leads are 0.
        """
        tail, lead = F.col("tail"), F.col("lead")
        bounds = [
            (F.col("first_cut"), tail),
            (F.lit(None), tail - F.col("shortfall")),
            (
                F.when(lead == 0, F.col("item")),
                F.when(lead >= 0, tail + lead * (1 + _ROUNDING_MARGIN)),
            ),
        ]
        sentinels = F.array(
            *[
                F.struct(item.alias("item"), score.alias("score"))
                for item, score in bounds
            ]
        )
        return (
            self._tails()
            .join(
                runner_up.select(*self.query, "item", "lead").for_join(),
                self.query,
                "left",
            )
            .select(
                *self.query, "length", F.inline(sentinels), F.lit(True).alias("rival")
            )
            .where(F.col("score").isNotNull())
        )

    def _ranked(self, scored: DataFrame) -> DataFrame:
        order = [self.search.compare("score").desc(), F.asc_nulls_first("item")]
        return top_per_group(scored, self.query, order, self.longest).where(
            "position <= length"
        )

    def _completed(self, ranked: DataFrame) -> DataFrame:
        """Keep each top k that contains no sentinel, and retry the other queries at a greater depth."""
        top_k = materialize(
            ranked.select(*self.result, "rival"), rivals=F.count("rival")
        )
        results = top_k.frame.select(*self.result)
        if not top_k.metrics["rivals"]:
            return results
        unresolved = materialize(top_k.frame.where("rival").select(*self.query))
        excluded = self.search.excluded
        retry_excluded = replace(
            excluded, frame=lookup_join(excluded, unresolved, self.query, "left_semi")
        )
        next_pass = _SearchPass(
            replace(self.search, excluded=retry_excluded),
            lookup_join(self.probes, unresolved, self.query, "left_semi"),
            self.depth * _DEPTH_GROWTH,
            self.slack * _SLACK_GROWTH,
            sizes=self.lists.for_join(),
        )
        return results.join(unresolved.for_join(), self.query, "left_anti").unionByName(
            next_pass.exact()
        )


def _term() -> Column:
    return F.col("coefficient") * F.col("value")


def _with_score(df: DataFrame) -> DataFrame:
    return df.withColumn("score", F.col("dot") * F.col("boost"))


def _unit_contribution() -> Column:
    """Return a posting's contribution to the score per unit of absolute coefficient."""
    return F.col("sign") * F.col("value") * F.col("boost")


def _level() -> Column:
    return significant(_unit_contribution(), _SIGNIFICANT_DIGITS)


def _is_plateau() -> Column:
    """Check whether every entry in the second half of a prefix equals the list's positive upper bound."""
    middle, upper_bound = (
        significant(c, _SIGNIFICANT_DIGITS) for c in ("middle", "ceiling")
    )
    return (upper_bound > 0) & (middle == upper_bound)
