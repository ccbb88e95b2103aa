"""Score scale definitions: bounds, the ten ranges and their labels, and risk segments."""

from pyspark.sql import Column
from pyspark.sql.functions import floor, get, least, lit, when

MIN_SCORE = 0
MAX_SCORE = 1000
RANGE_WIDTH = 100

# Classification label for each range, in ascending score order.
CLASSIFICATIONS = (
    "Very Poor",
    "Poor",
    "Below Average",
    "Fair",
    "Average",
    "Above Average",
    "Good",
    "Very Good",
    "Excellent",
    "Outstanding",
)
RANGE_NAMES = tuple(
    f"{start}-{start + RANGE_WIDTH}"
    for start in range(MIN_SCORE, MAX_SCORE, RANGE_WIDTH)
)

LOW_SEGMENT_BELOW = 300
HIGH_SEGMENT_FROM = 700


def score_range(score: Column) -> Column:
    """Return the name of the score's range. Lower bounds are inclusive; the last range also includes its upper bound."""
    index = least(floor(score / RANGE_WIDTH), lit(len(RANGE_NAMES) - 1))
    return get(lit(list(RANGE_NAMES)), index.cast("int"))


def score_segment(score: Column) -> Column:
    """Return the score's segment: `low` for high-risk wallets, `high` for reliable ones, otherwise `middle`."""
    return (
        when(score < LOW_SEGMENT_BELOW, "low")
        .when(score >= HIGH_SEGMENT_FROM, "high")
        .otherwise("middle")
    )
