"""Column expressions for review weights."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Review weight constants: verified flag values, rating range and bonus parameters.
VERIFIED, NOT_VERIFIED = "True", "False"
LOWEST_RATING, HIGHEST_RATING = 1, 5
VERIFIED_BONUS = 0.5
VOTES_PER_POINT = 50.0
MAX_HELPFUL_BONUS = 0.5

_ZERO_TOLERANCE = 1e-9


def review_weight(
    verified_bonus: float = VERIFIED_BONUS,
    votes_per_point: float = VOTES_PER_POINT,
    helpful_cap: float = MAX_HELPFUL_BONUS,
) -> Column:
    """Return the rating plus a verified purchase bonus and a capped bonus for helpful votes.

    A null rating gives a null weight, null votes get the full bonus, and negative votes lower
    the weight. Only the exact string ``True`` counts as verified.
    """
    is_verified = F.col("verified").eqNullSafe(VERIFIED).cast("double")
    helpful_bonus = F.least(
        F.lit(helpful_cap), F.col("helpful_votes") / votes_per_point
    )
    return F.col("rating") + is_verified * verified_bonus + helpful_bonus


def zero_if_negligible(total: Column) -> Column:
    """Set a near-zero sum of weights to exactly 0 to remove floating-point cancellation error."""
    return F.when(F.abs(total) < _ZERO_TOLERANCE, 0.0).otherwise(total)


def has_valid_rating() -> Column:
    """Check that the rating is in the valid range. A null rating returns false, not null."""
    return F.col("rating").between(LOWEST_RATING, HIGHEST_RATING).eqNullSafe(True)
