"""Experiment arms carried in the ``experiments`` array of each event."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two experiments: arms 1 and 2 belong to the first, arms 3 and 4 to the second.
FIRST_ARMS = (1, 2)
SECOND_ARMS = (3, 4)
ALL_ARMS = FIRST_ARMS + SECOND_ARMS


def _valid(exp: Column) -> Column:
    e0, e1 = F.get(exp, 0), F.get(exp, 1)
    ok = (F.size(exp) == 2) & (
        (e0.isin(*FIRST_ARMS) & e1.isin(*SECOND_ARMS)) | (e0.isin(*SECOND_ARMS) & e1.isin(*FIRST_ARMS)))
    return F.coalesce(ok, F.lit(False))


def arm_a(col: str = "experiments") -> Column:
    """The row's arm of the first experiment, or null when the array is not a valid pair."""
    exp = F.col(col)
    return F.when(_valid(exp), F.least(F.get(exp, 0), F.get(exp, 1)))


def arm_b(col: str = "experiments") -> Column:
    """The row's arm of the second experiment, or null when the array is not a valid pair."""
    exp = F.col(col)
    return F.when(_valid(exp), F.greatest(F.get(exp, 0), F.get(exp, 1)))


def has_arm(arm: int, col: str = "experiments") -> Column:
    """True when the row's valid pair of arms includes ``arm``."""
    side = arm_a(col) if arm in FIRST_ARMS else arm_b(col)
    return F.coalesce(side == arm, F.lit(False))
