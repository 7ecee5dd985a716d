"""Broadcasting a small join side only behind a checked size.

Static planning sizes a derived side (one row per capture, the ids of one
database, a list of fingerprints) by the size of the table it came from, so
it often plans a shuffle join that moves every row of the large side, and a
capture holding a large share of those rows lands in one task.  Adaptive
execution cannot undo that once the large side's shuffle has run.  Sides
whose size is bounded by construction are therefore counted first (the
count stops once the side has produced the bound plus one row; producing
them may still read the whole input) and broadcast when they fit; a side
over the bound keeps the shuffle join, where adaptive execution splits
skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a broadcast side may hold: the sides passed here are narrow (an id
# and a value or two), so a million rows stays within tens of megabytes.
DEFAULT_MAX_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows,
    otherwise ``df`` unchanged."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
