"""Validity rules of a rating row.

A row of the rating log is valid when movie, rating and time are present,
the rating is one of the ten half-star values and the movie is in the
catalogue. The first four rules need only the row itself; the catalogue
rule needs a join and is applied by the cleaning operator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The allowed star values: 0.5 to 5.0 in half steps.
STAR_VALUES = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]

# Quarantine reasons, in the order the rules are checked.
MISSING_MOVIE = "missing_movie"
MISSING_RATING = "missing_rating"
MISSING_TIME = "missing_time"
BAD_RATING = "bad_rating"
UNKNOWN_MOVIE = "unknown_movie"
REASONS = [MISSING_MOVIE, MISSING_RATING, MISSING_TIME, BAD_RATING, UNKNOWN_MOVIE]


def row_defect(movie_id: str = "movie_id", rating: str = "rating",
               rated_at: str = "rated_at") -> Column:
    """The first row-local rule a rating row breaks, or null if none."""
    return (
        F.when(F.col(movie_id).isNull(), F.lit(MISSING_MOVIE))
        .when(F.col(rating).isNull(), F.lit(MISSING_RATING))
        .when(F.col(rated_at).isNull(), F.lit(MISSING_TIME))
        .when(~F.col(rating).isin(STAR_VALUES), F.lit(BAD_RATING))
    )


def is_row_valid() -> Column:
    """True when a row passes every rule that needs no catalogue lookup."""
    return (
        F.col("movie_id").isNotNull()
        & F.col("rated_at").isNotNull()
        & F.col("rating").isNotNull()
        & F.col("rating").isin(STAR_VALUES)
    )


def latest_value() -> Column:
    """Ordering key of a valid rating: later ``rated_at`` wins, then higher rating.

    The time in microseconds and the rating in half stars (1 to 10) are
    packed into one BIGINT, ``micros * 16 + half_stars``, whose numeric order
    is the order of (time, rating). ``max`` over it is a fixed-width hash
    aggregate with map-side partial maxima, so a key re-sent thousands of
    times collapses inside each task before the shuffle. Only for rows that
    pass ``is_row_valid``.
    """
    return F.unix_micros(F.col("rated_at")) * F.lit(16) + (F.col("rating") * 2).cast("bigint")


def kept_rating(key: Column) -> Column:
    """The rating packed in a ``latest_value`` key."""
    return key.bitwiseAND(F.lit(15)).cast("double") / 2


def kept_time(key: Column) -> Column:
    """The ``rated_at`` packed in a ``latest_value`` key (exact, any sign)."""
    return F.timestamp_micros(F.shiftright(key, 4))
