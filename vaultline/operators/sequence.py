"""The previous row within a group, without gathering a group into one task.

A window over a whole group would send one customer's third of all rows to a
single task.  Here a window runs per group and slot of time, such as a day,
and the first row of a slot takes the last row of the group's slot before,
from a table with one row per group and slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, group: str, slot: str, order: list[str]) -> DataFrame:
    """Add ``previous``, a struct of the ``order`` columns on the group's row before (NULL on its first).

    ``slot`` must never fall while ``order`` rises, and rows must differ in ``order`` within a group.
    """
    row = F.struct(*order)
    slots = (df.groupBy(group, slot).agg(F.max(row).alias("_last"))
             .select(group, slot, F.lag("_last").over(Window.partitionBy(group).orderBy(slot)).alias("_before")))
    in_slot = F.lag(row).over(Window.partitionBy(group, slot).orderBy(*order))
    return (df.withColumn("previous", in_slot).join(slots, [group, slot])
            .withColumn("previous", F.coalesce("previous", "_before")).drop("_before"))
