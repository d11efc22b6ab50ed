"""How long visitors stay with what they look at."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def time_per_category(clicks: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """``session_id, page1_main_category, seconds``: time between clicks, counted for the earlier click's category.

    A click lasts until the session's next one, by ``received_at`` and then
    ``click_id``; it lasts 0 seconds if none comes within ``pause_minutes``.
    Clicks without a category end the one before them and are not listed.

    Only clicks within a pause of each other matter, so a session is cut into
    stretches of four pauses.  Each stretch also sees the clicks of the first
    pause after it, and no task holds a long session whole.
    """
    pause = pause_minutes * 60_000_000
    stretch = 4 * pause
    time = F.unix_micros(F.col("received_at").cast("timestamp"))
    timed = clicks.where("session_id IS NOT NULL").select("session_id", "click_id", "page1_main_category", time.alias("time"))
    own = F.floor(F.col("time") / stretch)
    early = F.col("time") - own * stretch <= pause
    seen = timed.select(
        "*", own.alias("own"), F.explode(F.when(early, F.array(own, own - 1)).otherwise(F.array(own))).alias("stretch")
    )
    following = F.lead("time").over(Window.partitionBy("session_id", "stretch").orderBy("time", "click_id"))
    lasting = seen.withColumn("lasts", following - F.col("time")).where("own = stretch AND page1_main_category IS NOT NULL")
    spent = F.sum(F.when(F.col("lasts") <= pause, F.col("lasts")).otherwise(0))
    return lasting.groupBy("session_id", "page1_main_category").agg((spent / 1_000_000).alias("seconds"))
