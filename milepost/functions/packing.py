"""Pack pairs of integers into a single sort key."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_RANGE = 2**32


def pack_sort_key(first: str, second: str) -> Column:
    """Pack two 32-bit columns into a 64-bit key that preserves their sort order.

    Spark can use hash aggregation for ``min`` on a number, but needs sort aggregation for a struct.
    """
    return F.col(first).cast("long") * INT_RANGE + (
        F.col(second).cast("long") + INT_RANGE // 2
    )
