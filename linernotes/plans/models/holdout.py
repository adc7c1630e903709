"""Define the holdout set of artists, excluded from training and used for evaluation."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_held_out() -> Column:
    """Return whether ``id`` ends in a digit, which selects about a sixth of all ids."""
    return F.col("id").rlike(r"[0-9]\z")
