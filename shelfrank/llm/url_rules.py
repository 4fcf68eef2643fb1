"""Allow or block URLs by host and path rules, using a sort-merge range join in built-in functions.

Reversing the labels of ``www.example.com`` gives ``com.example.www.``, so a host and its subdomains
share a prefix. Keys with a common prefix form an interval, and any two such intervals are nested or
disjoint. A sweep-line pass over sorted URLs and interval endpoints therefore finds all matching
rules for each URL. This scales to any number of rules, which are never broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.llm.corpus import ascii_lower, deduplicate_by_id, to_valid_utf8
from shelfrank.llm.layout import range_partition
from shelfrank.plans.parallel import union_all

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# This byte never occurs in UTF-8, so appending it to a prefix gives an upper bound for all keys with that prefix.
_MAX_BYTE = b"\xff"
_PUSH, _LOOK, _POP = 1, 0, -1


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host after the first ``://``, up to ``/``, ``?`` or ``#``; empty without ``://``."""
    return ascii_lower(F.regexp_extract(to_valid_utf8(url), _HOST_AND_PATH_PATTERN, 1))


def extract_path(url: Column | str) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(to_valid_utf8(url), _HOST_AND_PATH_PATTERN, 2)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return page_id, host, path, rule and verdict for each page in ``pages`` (page_id, url).

    A rule (verdict, host, path) matches its host and all subdomains if its path is a prefix of the
    URL's path. The longest rule takes precedence, with ties broken by host length. Duplicate rules
    with conflicting verdicts resolve to block. A null rule path is treated as empty, and rules with
    a null host or verdict are ignored.

    Unmatched URLs get a null rule and the ``default`` verdict. A null URL, or one without ``://``,
    has an empty host and path. Pages with a null id are dropped, the rest are deduplicated by id,
    and other columns are ignored. Either table may be empty.
    """
    urls = deduplicate_by_id(pages.select("page_id", "url"), "page_id", "url").select(
        "page_id", extract_host("url").alias("host"), extract_path("url").alias("path")
    )
    normalised_rules = (
        rules.where(F.col("host").isNotNull() & F.col("verdict").isNotNull())
        .groupBy(ascii_lower("host").alias("host"), to_valid_utf8("path").alias("path"))
        .agg(F.max("verdict").alias("verdict"))
    )
    rule_name = F.concat("host", "path")
    rule = F.struct(
        F.length(rule_name).alias("length"),
        F.length("host").alias("depth"),
        rule_name.alias("name"),
        "verdict",
    )

    # Rules constrain host and path separately, so match on host first, then on path.
    rule_hosts = normalised_rules.select(
        _reverse_host("host").alias("key"), _reverse_host("host").alias("entry")
    ).distinct()
    host_matches = _match_prefixes(
        urls.select(_reverse_host("host").alias("key"), "page_id", "path"), rule_hosts
    ).select("page_id", "path", F.explode("stack").alias("ruled_host"))
    rule_matches = _match_prefixes(
        host_matches.select(
            F.concat_ws("/", "ruled_host", "path").alias("key"), "page_id"
        ),
        normalised_rules.select(
            F.concat_ws("/", _reverse_host("host"), "path").alias("key"),
            rule.alias("entry"),
        ),
    )
    longest_matches = rule_matches.groupBy("page_id").agg(
        F.max(F.try_element_at("stack", F.lit(-1))).alias("winner")
    )
    return urls.join(longest_matches, "page_id", "left").select(
        *urls.columns,
        F.col("winner.name").alias("rule"),
        F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
    )


def _reverse_host(host: str) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _match_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return each point with a ``stack`` of the entries whose keys are prefixes of its key, longest last.

    A prefix is pushed at the start of its interval and popped at the end. The running sum of these
    steps is the stack depth, and each level holds the entry last pushed at that depth.
    Events are range-partitioned, and a hot key may be split across partitions. An interval that
    spans several partitions is pushed again at the start of each subsequent one it overlaps.
    """
    key = F.col("key").cast("binary")
    intervals = prefixes.select(key.alias("opening"), "entry")
    events = [
        intervals.withColumns({"key": F.col("opening"), "step": F.lit(_PUSH)}),
        intervals.withColumns(
            {"key": F.concat("opening", F.lit(_MAX_BYTE)), "step": F.lit(_POP)}
        ),
        points.withColumns({"key": key, "step": F.lit(_LOOK)}),
    ]
    sort_cols = ["key", F.desc("step")]
    partitioned_events = range_partition(union_all(events), *sort_cols, "page_id")
    carryover_events = (
        partitioned_events.where(F.col("step") != _LOOK)
        .groupBy(F.col("opening").alias("key"), "entry")
        .agg(F.min("slice").alias("first"), F.max("slice").alias("last"))
        .where("first < last")
        .select(
            "key",
            "entry",
            F.explode(F.sequence(F.col("first") + 1, "last")).alias("slice"),
        )
        .withColumn("step", F.lit(_PUSH))
    )
    running_window = (
        Window.partitionBy("slice")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    all_events = union_all([partitioned_events, carryover_events])
    stack_depth = F.sum("step").over(running_window).cast("int").alias("height")
    max_depth = (
        all_events.where(F.col("step") != _LOOK)
        .select(stack_depth)
        .agg(F.max("height"))
        .first()[0]
        or 1
    )
    stack_entries = [
        F.last(
            F.when(
                (F.col("step") == _PUSH) & (F.col("height") == level), F.col("entry")
            ),
            True,
        ).over(running_window)
        for level in range(1, max_depth + 1)
    ]
    return (
        all_events.select("*", stack_depth)
        .withColumn("stack", F.slice(F.array(*stack_entries), 1, F.col("height")))
        .where(F.col("step") == _LOOK)
        .select(*points.drop("key").columns, "stack")
    )
