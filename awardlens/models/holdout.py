"""Train/holdout split for model evaluation."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Evaluation(NamedTuple):
    """A model's predictions and its holdout metric, which is ``None`` if it cannot be computed."""

    predictions: DataFrame
    quality: float | None


def is_held_out() -> Column:
    """Match all rows of every fifth contract id. Splitting by contract prevents leakage through amendments."""
    return (F.col("contractid") % 5).eqNullSafe(0)
