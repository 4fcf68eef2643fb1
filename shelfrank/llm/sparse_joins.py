"""Join texts by id to a table that matches only some of them, shuffling only candidate matches.

A regular join shuffles every text once that table is too large to broadcast. A bitmap of the same
size covers a hundred times as many ids and acts as a Bloom filter: rows whose bit is unset bypass
the join, at the cost of a second scan. Results are exact for any number of ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.plans.lineage import MeasuredFrame, checkpointed, materialize
from shelfrank.plans.parallel import union_all
from shelfrank.plans.settings import BROADCAST_BYTES

# The size of the bitmaps that bitmap_construct_agg builds.
_PAGE_BYTES = 4096
_PAGE_BITS = 8 * _PAGE_BYTES


def split_by_bloom_filter(
    df: DataFrame, ids: MeasuredFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into definite non-matches and candidate matches for ``ids``.

    ``ids`` has one integer column, which must also exist in ``df``. Duplicate ids are allowed and
    nulls never match. The bitmap never exceeds the broadcast threshold. If there are more ids than
    bits, every row is a candidate.
    """
    (join_key,) = ids.frame.columns
    # Use an odd number of bits so that ids differing only in their high bits do not collide.
    n_bits = BROADCAST_BYTES.of(df.sparkSession) // _PAGE_BYTES * _PAGE_BITS - 1
    if ids.rows > n_bits:
        return df.limit(0), df
    slot = F.pmod(F.col(join_key).cast("long"), F.lit(n_bits))
    position_cols = [
        F.floor(slot / _PAGE_BITS).alias("page"),
        (slot % _PAGE_BITS).cast("int").alias("bit"),
    ]
    bitmap_pages = (
        ids.frame.dropna()
        .select(*position_cols)
        .groupBy("page")
        .agg(F.bitmap_construct_agg("bit").alias("bits"))
    )
    probed_df = df.select(*position_cols, F.struct("*").alias("row")).join(
        F.broadcast(checkpointed(bitmap_pages)), "page", "left"
    )
    is_candidate = F.coalesce(_is_bit_set(F.col("bits"), F.col("bit")), F.lit(False))
    return probed_df.where(~is_candidate).select("row.*"), probed_df.where(
        is_candidate
    ).select("row.*")


def anti_join_ids(df: DataFrame, ids: MeasuredFrame) -> DataFrame:
    """Return the rows of ``df`` whose id is not in ``ids``, with their columns unchanged."""
    if ids.is_small:
        return df.join(ids.for_join(), ids.frame.columns, "left_anti").select(df["*"])
    unmatched_df, candidate_df = split_by_bloom_filter(df, ids)
    return unmatched_df.unionByName(
        candidate_df.join(ids.frame.hint("merge"), ids.frame.columns, "left_anti")
    )


def sparse_left_join(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Left join on the integer ``join_key``. Unmatched rows get nulls in the columns of ``lookup_df``."""
    materialized_lookup = materialize(lookup_df)
    unmatched_df, candidate_df = split_by_bloom_filter(
        df, materialized_lookup.select(join_key)
    )
    return union_all(
        [
            unmatched_df,
            candidate_df.join(
                materialized_lookup.frame.hint("merge"), join_key, "left"
            ),
        ]
    )


def _is_bit_set(bitmap: Column, bit_index: Column) -> Column:
    byte = F.conv(
        F.hex(F.substring(bitmap, F.shiftright(bit_index, 3) + 1, F.lit(1))), 16, 10
    ).cast("int")
    return F.getbit(byte, bit_index % 8) == 1
