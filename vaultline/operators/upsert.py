"""Keyed merge of daily batches into a current-state table.

Storage here has no MERGE statement, so a merge is expressed as a set
operation: the stored rows and the batch's candidate rows are unioned and the
newest row per key wins.  Replaying a batch, or merging batches out of order,
leaves the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.operators.dedup import latest_batch_row


def merge_latest(stored: DataFrame | None, batches: DataFrame, key: str,
                 batch_col: str = "ingest_date") -> DataFrame:
    """Merge one or more batches: per key, the row of the newest batch (smallest row on ties)."""
    cols = [c for c in batches.columns if c not in (batch_col, "src_file")]
    cand = batches.select(*cols, F.col(batch_col).alias("updated_on"))
    if stored is not None:
        cand = stored.select(*cols, "updated_on").unionByName(cand)
    return latest_batch_row(cand, [key], batch_col="updated_on").select(*cols, "updated_on")
