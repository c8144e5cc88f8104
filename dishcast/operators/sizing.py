"""Size-checked broadcasts and lineage cuts.

A side is broadcast only after its row count has been measured and found
within a bound; beyond the bound the join stays a shuffle join (where adaptive
execution may still pick a broadcast from the measured shuffle size).
Measuring means materializing: the side is written once as a reliable
checkpoint in the shared checkpoint folder, so counting it and joining it do
not compute it twice, and a lost executor recomputes nothing upstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishcast.tables import shared_dir


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a reliable checkpoint and continue from the saved copy."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, max_rows: int, stored: bool = False) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    ``df`` is materialized first unless ``stored`` says it is already a saved
    table (or cheap to derive from one), so counting it does not compute it
    a second time.
    """
    saved = df if stored else materialize(df)
    if saved.count() <= max_rows:
        return F.broadcast(saved)
    return saved
