"""Per-session and per-driver summaries of landed race control and intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from gridwalk.functions.text import strip_space
from gridwalk.sources.landed import RECORD_SCHEMAS, latest_records


def race_control_summary(api: DataFrame) -> DataFrame:
    """Per session: messages, flags by colour, and safety-car periods.

    Equal records count once. A period opens with the message that the safety car
    is deployed, unless one is open, and ends with the next one that it comes in.
    """
    fields = RECORD_SCHEMAS["race_control"].fieldNames()
    flag, message = F.upper(strip_space("flag")), F.upper(strip_space("message"))
    recs = (latest_records(api, "race_control").where("session_key is not null")
            .groupBy(*fields).agg(F.min(F.struct("response_id", "ordinal")).alias("place"))
            .select("session_key", "date", "place", flag.alias("flag"),
                    F.when(message == "SAFETY CAR DEPLOYED", 1).when(message == "SAFETY CAR IN THIS LAP", 0).alias("out")))
    counts = recs.groupBy("session_key").agg(
        F.count(F.lit(1)).alias("n_messages"), F.count("flag").alias("n_flags"),
        F.count_if(F.col("flag").isin("YELLOW", "DOUBLE YELLOW")).alias("n_yellow"),
        F.count_if(F.col("flag") == "RED").alias("n_red"), F.count_if(F.col("flag") == "BLUE").alias("n_blue"))
    # Only changes between out and in count: of several deployments in a row the first opens.
    in_order = Window.partitionBy("session_key").orderBy("date", "place")
    changes = (recs.where("out is not null and date is not null")
               .withColumn("before", F.coalesce(F.lag("out").over(in_order), F.lit(0))).where("out <> before")
               .withColumn("end", F.lead("date").over(in_order)).where("out = 1"))
    periods = changes.groupBy("session_key").agg(
        F.count(F.lit(1)).alias("safety_car_periods"),
        F.sum((F.unix_micros("end") - F.unix_micros("date")) / 1e6).alias("safety_car_seconds"))
    return counts.join(periods, "session_key", "left").na.fill(0, ["safety_car_periods", "safety_car_seconds"])


def interval_gap_summary(intervals: DataFrame) -> DataFrame:
    """Per session and driver: rows, gaps in seconds with their exact median and
    greatest value, and the most laps behind."""
    text = strip_space("gap_to_leader")
    gap = F.when(text.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), text.try_cast("double"))
    laps = F.regexp_extract(F.upper(text), r"^\+?(\d+) LAPS?$", 1).try_cast("int")
    return (intervals.select("session_key", "driver_number", gap.alias("gap"), laps.alias("laps"))
            .groupBy("session_key", "driver_number")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count("gap").alias("n_gaps"),
                 F.median("gap").alias("median_gap"), F.max("gap").alias("worst_gap"),
                 F.coalesce(F.max("laps"), F.lit(0)).alias("max_laps_down")))
