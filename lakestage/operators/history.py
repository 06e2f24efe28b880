"""Build SCD Type 2 history from repeated observations, splitting hot keys across tasks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakestage.functions.text import column
from lakestage.operators.skew import LookupTable
from lakestage.sources.scratch import materialize

SKEW_THRESHOLD_ROWS = 5_000

_MICROS_PER_HOUR = 3_600_000_000


def build_value_history(
    df: DataFrame,
    key: str,
    time: str,
    value: str,
    skew_threshold: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Return one version per run of consecutive equal values for each key.

    Each version has ``version_no``, ``valid_from``, ``valid_to`` and ``is_current``. Rows with a
    null key, time or value are ignored, and timestamp ties resolve to the maximum value.

    A regular key uses one window partition. A hot key, with more than ``skew_threshold`` rows, is
    partitioned by *period*, and only a one-row summary of each is compared across periods. A
    period is one hour or, if that hour is also hot, an equal slice of its observed time range.
    """
    events_df = df.select(column(key), column(time), column(value)).toDF(
        "key", "time", "value"
    )
    epoch = F.lit("1970-01-01").cast(events_df.schema["time"].dataType)
    micros = ((F.col("time") - epoch).cast("decimal(18, 6)") * 1_000_000).cast("bigint")
    events_df = events_df.dropna().withColumn(
        "hour", micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR))
    )
    is_hot = F.col("count") > skew_threshold
    hot_keys = LookupTable(events_df.groupBy("key").count().filter(is_hot), ["key"])
    period_length = (F.max(micros) - F.min(micros)) * skew_threshold / F.count("*")
    hourly_stats_df = (
        hot_keys.join(events_df, "left_semi")
        .groupBy("key", "hour")
        .agg(F.count("*").alias("count"), (F.floor(period_length) + 1).alias("span"))
    )
    hot_hours = LookupTable(
        hourly_stats_df.filter(is_hot).drop("count"), ["key", "hour"]
    )

    def find_changes(how: str) -> DataFrame:
        """Find changes for hot (``inner``) or all (``left``) keys. Only hot keys get a period."""
        joined_df = hot_hours.join(hot_keys.join(events_df, how))
        start = micros - (micros - F.col("hour")) % F.coalesce(
            "span", F.lit(_MICROS_PER_HOUR)
        )
        return _find_changes_within_periods(
            joined_df.withColumn("period", F.when(is_hot, start))
        )

    period_links_df = materialize(_link_periods(find_changes("inner")))
    run_no = F.col("change_no") - F.zeroifnull(F.col("continues").cast("int"))
    valid_to = F.coalesce("next_in_period", "next_after_period")
    return (
        find_changes("left")
        .join(period_links_df, ["key", "period"], "left")
        .filter(run_no > 0)
        .select(
            F.col("key").alias(key),
            (F.zeroifnull("earlier_runs") + run_no).alias("version_no"),
            F.col("value").alias(value),
            F.col("time").alias("valid_from"),
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
        )
    )


def _find_changes_within_periods(events_df: DataFrame) -> DataFrame:
    """Keep the first observation and every later value change for each key and period."""
    period_window = Window.partitionBy("key", "period").orderBy("time")
    return (
        events_df.groupBy("key", "period", "time")
        .agg(F.max("value").alias("value"))
        .withColumn(
            "repeats", F.col("value").eqNullSafe(F.lag("value").over(period_window))
        )
        .filter(~F.col("repeats"))
        .withColumn("change_no", F.row_number().over(period_window))
        .withColumn("next_in_period", F.lead("time").over(period_window))
    )


def _link_periods(changes_df: DataFrame) -> DataFrame:
    """Compute the metadata needed to merge runs across period boundaries.

    For each key and period, returns whether it ``continues`` the previous run, the number of
    earlier runs, and the start time of the first run after the period.
    """
    periods_df = changes_df.groupBy("key", "period").agg(
        F.count("*").alias("changes"),
        F.min_by("value", "time").alias("opening"),
        F.max_by("value", "time").alias("closing"),
        F.min("time").alias("first_change"),
        F.min("next_in_period").alias("second_change"),
    )
    key_window = Window.partitionBy("key").orderBy("period")
    continues_run = F.col("opening").eqNullSafe(F.lag("closing").over(key_window))
    run_count = F.col("changes") - F.col("continues").cast("int")
    run_start = F.when(F.col("continues"), F.col("second_change")).otherwise(
        F.col("first_change")
    )
    # In descending order, later periods form a growing frame that Spark updates incrementally.
    later_window = key_window.orderBy(F.desc("period")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return periods_df.withColumn("continues", continues_run).select(
        "key",
        "period",
        "continues",
        (F.sum(run_count).over(key_window) - run_count).alias("earlier_runs"),
        F.min(run_start).over(later_window).alias("next_after_period"),
    )
