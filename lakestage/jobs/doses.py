"""Dose reports. Records can be resent or corrected, so doses are counted by distinct id."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakestage import registry
from lakestage.functions.text import UNKNOWN, label
from lakestage.operators.quantiles import compute_quantiles_by_group
from lakestage.operators.skew import with_group_totals
from lakestage.sources.scratch import materialize


def build_dose_rollup(doses: DataFrame) -> DataFrame:
    """Roll up distinct administered doses and clients by county, vaccine and month.

    ``level`` is the number of grouping dimensions; rolled-up dimensions contain ``all``. Groups are
    first collected per id (bounded by the report's row count), then each id is counted once per
    group, subtotal and grand total. This takes two shuffles overall instead of two per level.
    """
    dimensions = {
        "county": F.coalesce(label(F.col("county")), F.lit(UNKNOWN)),
        "vaccine": F.coalesce(label(F.col("vaccine_name")), F.lit(UNKNOWN)),
        "month": registry.dose_month(),
    }

    def expand_rollup_keys(group: Column) -> Column:
        return F.array(
            *[F.slice(group, 1, level) for level in range(len(dimensions) + 1)]
        )

    return (
        _filter_administered(doses)
        .select(F.array(*dimensions.values()).alias("group"), *registry.ID_COLUMNS)
        .unpivot("group", list(registry.ID_COLUMNS), "kind", "id")
        .dropna()
        .groupBy("kind", "id")
        .agg(
            F.flatten(F.transform(F.collect_set("group"), expand_rollup_keys)).alias(
                "groups"
            )
        )
        .select("kind", F.explode(F.array_distinct("groups")).alias("group"))
        .groupBy("group")
        .agg(
            F.count_if(F.col("kind") == "immunization_id").alias("doses"),
            F.count_if(F.col("kind") == "client_id").alias("clients"),
        )
        .select(
            F.size("group").alias("level"),
            *[
                F.coalesce(F.get("group", index), F.lit("all")).alias(name)
                for index, name in enumerate(dimensions)
            ],
            "doses",
            "clients",
        )
    )


def get_dated_doses(doses: DataFrame) -> DataFrame:
    """Return ``client_id``, ``vaccine`` and ``dose_date`` for administered doses with all three."""
    administered_df = doses.filter(registry.was_administered())
    vaccine = label(F.col("vaccine_name")).alias("vaccine")
    return administered_df.select(
        "client_id", vaccine, registry.dose_date().alias("dose_date")
    ).dropna()


def build_dose_series(doses: DataFrame) -> DataFrame:
    """Number each client's dose dates per vaccine and compute the days since the previous dose.

    Records are pre-aggregated by date, so a window partition has at most one row per day, even for
    the skewed placeholder client id.
    """
    dated_df = get_dated_doses(doses)
    daily_counts = dated_df.groupBy(*dated_df.columns).agg(
        F.count("*").alias("records")
    )
    series_window = Window.partitionBy("client_id", "vaccine").orderBy("dose_date")
    return daily_counts.withColumns(
        {
            "dose_no": F.row_number().over(series_window),
            "days_since_previous": F.datediff(
                "dose_date", F.lag("dose_date").over(series_window)
            ),
        }
    )


def compute_reaction_rates_by_lot(doses: DataFrame) -> DataFrame:
    """Compute each lot's reaction rate alongside the overall rate for its vaccine."""
    lot_counts = materialize(
        _filter_administered(doses)
        .select(
            label(F.col("vaccine_name")).alias("vaccine"),
            label(F.col("lot_number")).alias("lot"),
            "immunization_id",
            registry.had_reaction().alias("reacted"),
        )
        .dropna()
        .groupBy("vaccine", "lot", "immunization_id")
        .agg(F.bool_or("reacted").alias("reacted"))
        .groupBy("vaccine", "lot")
        .agg(F.count("*").alias("doses"), F.count_if("reacted").alias("reactions"))
    )
    totals = {
        "all_doses": (F.sum, F.col("doses")),
        "all_reactions": (F.sum, F.col("reactions")),
    }
    return with_group_totals(lot_counts, ["vaccine"], "lot", totals).select(
        *lot_counts.columns,
        (F.col("reactions") / F.col("doses")).alias("rate"),
        (F.col("all_reactions") / F.col("all_doses")).alias("vaccine_rate"),
    )


def compute_reporting_lag(doses: DataFrame) -> DataFrame:
    """Compute per-facility quantiles of the days between a dose and its arrival in the lake."""
    lag = F.datediff(F.col("received_at").cast("date"), registry.dose_date())
    lags = doses.select(registry.facility().alias("facility"), lag.alias("lag"))
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "max_lag": 1.0}
    return compute_quantiles_by_group(lags, "facility", "lag", quantiles)


def _filter_administered(doses: DataFrame) -> DataFrame:
    return doses.filter(
        F.col("immunization_id").isNotNull() & registry.was_administered()
    )
