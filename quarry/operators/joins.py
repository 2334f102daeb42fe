"""Joins against key tables whose size is checked before they are broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key table is shipped to every executor only below this many rows; larger
# ones are joined by shuffle, where adaptive execution splits skewed keys.
BROADCAST_ROW_LIMIT = 2_000_000


def sized_broadcast(small: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``small`` with a broadcast hint when its counted size allows it.

    Pass a materialised table: counting it then reads only file metadata.
    """
    return F.broadcast(small) if small.count() <= row_limit else small


def join_keys(big: DataFrame, keys: DataFrame, on, how: str, row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join ``big`` to a key table, broadcasting the key table only if it is small enough."""
    return big.join(sized_broadcast(keys, row_limit), on, how)
