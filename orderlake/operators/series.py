"""Daily time series. Window partitions hold at most one row per day, regardless of input size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    date_add,
    date_sub,
    lead,
    least,
    posexplode,
    sequence,
    when,
)


def fill_missing_days(
    daily: DataFrame, keys: Sequence[str], date_col: str, value_col: str
) -> DataFrame:
    """Fill the gaps between each key's first and last date, setting ``value_col`` to 0."""
    next_date = lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    intervals = daily.withColumn("_until", coalesce(date_sub(next_date, 1), date_col))
    days = intervals.select(
        *keys,
        posexplode(sequence(date_col, "_until")).alias("_offset", date_col),
        value_col,
    )
    filled_value = when(col("_offset") == 0, col(value_col)).otherwise(0)
    return days.select(*keys, date_col, filled_value.alias(value_col))


def rolling_distinct_counts(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
    window_days: Mapping[str, int],
) -> DataFrame:
    """Compute exact distinct counts over trailing windows for each key and date in the input.

    An occurrence counts from its date until it leaves the window or the same value occurs again.
    It is encoded as a +1 and a -1 in a running sum, which avoids exploding it to every window day.
    """
    occurrences = df.select(*keys, value_col, date_col).distinct()
    next_seen = lead(date_col).over(
        Window.partitionBy(*keys, value_col).orderBy(date_col)
    )
    expiry_dates = [
        least(date_add(date_col, days), col("_seen_again"))
        for days in window_days.values()
    ]
    events = occurrences.withColumn("_seen_again", next_seen).select(
        *keys, posexplode(array(date_col, *expiry_dates)).alias("_event", date_col)
    )
    added, *expired_counts = (
        count_if(col("_event") == i) for i in range(len(window_days) + 1)
    )
    deltas = events.groupBy(*keys, date_col).agg(
        added.alias("_sightings"),
        *(
            (added - expired).alias(name)
            for name, expired in zip(window_days, expired_counts)
        ),
    )
    running_window = Window.partitionBy(*keys).orderBy(date_col)
    counts = deltas.withColumns(
        {name: F.sum(name).over(running_window) for name in window_days}
    )
    return counts.filter("_sightings > 0").drop("_sightings")
