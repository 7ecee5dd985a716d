"""Small stored summaries of captures that add up to figures of the whole fleet.

Distinct counts and percentiles of single captures cannot be added up, their
sketches can.  A delivery of new captures is summarised once; fleet-wide figures then come from the
summaries, whose size depends on the number of captures and databases and
not on their batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capscope.functions.columns import name_key
from capscope.functions.sizing import bounded_broadcast
from capscope.operators.workload import database_names

#: Distinct counts err by 0.8 % (standard deviation) with 2^14 registers, ranks by 0.4 % with 800 kept values;
#: a sketch of fewer values is exact.
DISTINCT_BITS = 14
RANK_VALUES = 800


def summarize_captures(batches: DataFrame, databases: DataFrame) -> DataFrame:
    """One row per capture and database name: number of batches, and sketches of fingerprints and durations.

    Names are lower-cased without trailing spaces; batches of a database without a name have a row with NULL.
    Rows with one ``batch_seq`` are copies and count once.
    """
    names = database_names(databases).select("capture_id", "database_id", name_key("name").alias("database"))
    runs = batches.select("batch_seq", "capture_id", "database_id", "hash_id", "duration_us").dropDuplicates(["batch_seq"])
    return runs.join(bounded_broadcast(names), ["capture_id", "database_id"], "left").groupBy("capture_id", "database").agg(
        F.count("*").alias("batches"), F.hll_sketch_agg("hash_id", DISTINCT_BITS).alias("fingerprints"),
        F.count("duration_us").alias("timed"), F.kll_sketch_agg_bigint("duration_us", RANK_VALUES).alias("durations"))


def store_summaries(batches: DataFrame, databases: DataFrame, table: str) -> None:
    """Summarise the delivered captures into ``table``; a capture delivered again replaces its summary.

    Summaries of other captures are neither read nor written, and repeating a delivery changes nothing.
    """
    (summarize_captures(batches, databases).repartition("capture_id").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("capture_id").parquet(table))


def fleet_summary(summaries: DataFrame, share: float = 0.95) -> DataFrame:
    """Per database name over all captures: captures, batches, distinct fingerprints and a percentile of durations."""
    timed = F.when(F.col("timed") > 0, F.col("durations"))
    merged = summaries.groupBy("database").agg(
        F.count("*").alias("captures"), F.sum("batches").alias("batches"),
        F.hll_sketch_estimate(F.hll_union_agg("fingerprints")).alias("fingerprints"),
        F.sum("timed").alias("timed"), F.kll_merge_agg_bigint(timed).alias("durations"))
    slow = F.when(F.col("timed") > 0, F.kll_sketch_get_quantile_bigint("durations", F.lit(share)))
    return merged.select("database", "captures", "batches", "fingerprints", slow.alias(f"p{round(share * 100)}_us"))
