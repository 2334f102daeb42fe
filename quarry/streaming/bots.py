"""The bot set, maintained while events stream in.

Whether a user is a bot depends only on the user's two earliest distinct events, and
the two earliest of a log are among the two earliest of its parts. So each micro-batch
adds at most two events per user to a log of first events, and the bot rule runs on
that small log. A late earlier event can grant or withdraw bot status, and repeated
rows or batches change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from quarry.operators.bots import first_events

EVENT = ["uid", "tstamp", "action"]


def earliest(events: DataFrame) -> DataFrame:
    """The events of a micro-batch, or of the log itself, that the bot rule may need."""
    return first_events(events).select(*EVENT)
