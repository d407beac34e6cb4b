"""Change of demand between two scoring runs of the same city."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Score differences below this are rounding, not change.
LEAST_CHANGE = 1e-9


def demand_change(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Scores and priority classes of both runs for every cell that either has.

    ``score_change`` is the later score less the earlier one, 0 where they differ by
    rounding only, and null for cells that one run lacks.
    """
    old = earlier.select("cell_id", F.col("demand_score").alias("old_score"), F.col("demand_priority").alias("old_priority"))
    new = later.select("cell_id", F.col("demand_score").alias("new_score"), F.col("demand_priority").alias("new_priority"))
    change = F.col("new_score") - F.col("old_score")
    return old.join(new, "cell_id", "full").select(
        "cell_id", "old_score", "new_score",
        F.when(F.abs(change) < LEAST_CHANGE, 0.0).otherwise(change).alias("score_change"),
        "old_priority", "new_priority",
    )
