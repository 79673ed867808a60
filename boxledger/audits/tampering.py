"""Rank vehicles by risk of box tampering.

The score is rule-based so that inspectors can interpret it. It prioritises vehicles for review; for
a probability learned from inspections, see ``models.inspections``. Signals are computed from the
repaired counter series, so that a provider's data errors don't count against the owner.
"""

from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    greatest,
    lag,
    lit,
    median,
    struct,
    when,
)

from boxledger.audits.counters import find_frozen_periods, get_latest_valid_checks
from boxledger.audits.repair import TRUSTED_STATUSES, repair_series
from boxledger.feeds.boxes import deduplicate_events, pair_outages
from boxledger.jobs import job
from boxledger.operators.ranks import rank_descending
from boxledger.operators.tasks import repartition_by_keys
from boxledger.schema import TERM_KEY, VEHICLE_KEY
from boxledger.sources.folders import checkpoint
from boxledger.sources.tables import read_snapshots, read_table

# Maps each signal to (maximum score, value per term that yields half of that score). Some signals
# have benign causes: parking also freezes the counters, and a box swap also restarts them.
RISK_SIGNALS = {
    "frozen_days": (0.3, 60),
    "restarts": (0.2, 1),
    "long_outages": (0.4, 1),
    "tamper_alerts": (0.5, 1),
    "unrecorded_km": (0.9, 1000),
}

_LONG_OUTAGE_SECONDS = 24 * 3600

# A working box records most of the odometer distance; only the shortfall below this share counts.
_EXPECTED_SHARE = 0.6

# A higher daily rate between two inspections indicates a mistyped reading.
_MAX_ODOMETER_KM_PER_DAY = 300


def score_tampering(
    snapshots: DataFrame, events: DataFrame, checks: DataFrame
) -> DataFrame:
    """Return the signals, ``risk_score`` and ``risk_rank`` for each vehicle with a known plate.

    Signals are normalised by the plate's number of terms, so long membership alone adds no risk.
    They combine as independent probabilities, so several weak signals can outrank a strong one.
    ``main_sign`` names the strongest signal, or is null if the vehicle has none.
    """
    repaired = checkpoint(repair_series(snapshots.where(col("targa_hmac").isNotNull())))
    plate_signals = _compute_odometer_signals(repaired, checks).join(
        _compute_event_signals(events), "targa_hmac", "left"
    )
    signals = (
        _compute_counter_signals(repaired).join(plate_signals, "targa_hmac").fillna(0)
    )

    score = 1 - reduce(mul, (1 - score_signal(signal) for signal in RISK_SIGNALS))
    strongest = greatest(
        *(struct(score_signal(s), lit(s).alias("sign")) for s in RISK_SIGNALS)
    )
    scored = signals.select(
        *VEHICLE_KEY,
        "terms",
        *RISK_SIGNALS,
        when(score > 0, strongest["sign"]).alias("main_sign"),
        F.round(score, 4).alias("risk_score"),
    )
    return rank_descending(checkpoint(scored), [], "risk_score", "risk_rank").drop(
        "group_size"
    )


def score_signal(signal: str) -> Column:
    max_score, half_saturation = RISK_SIGNALS[signal]
    return max_score * col(signal) / (col(signal) + half_saturation * col("terms"))


def _compute_counter_signals(days: DataFrame) -> DataFrame:
    """Count each vehicle's mid-term restarts and frozen counter days without a revocation."""
    trusted = days.where(col("status").isin(*TRUSTED_STATUSES)).withColumnRenamed(
        "km_reported", "km_tot"
    )
    frozen_periods = find_frozen_periods(
        repartition_by_keys(trusted, TERM_KEY, days.count())
    ).where(~col("revocation_seen"))
    signal_rows = days.selectExpr(*VEHICLE_KEY, "0 AS frozen_days", "status").union(
        frozen_periods.selectExpr(*VEHICLE_KEY, "datediff(last_day, first_day)", "NULL")
    )
    return signal_rows.groupBy(*VEHICLE_KEY).agg(
        F.sum("frozen_days").alias("frozen_days"),
        count_if(col("status") == "restart").alias("restarts"),
    )


def _compute_event_signals(events: DataFrame) -> DataFrame:
    """Count long outages and tamper alerts per plate.

    Uses the outage count rather than total duration, because one lost event could make an outage
    appear to last for months.
    """
    tamper_events = events.where(col("event_type") == "TAMPER")
    alerts = deduplicate_events(
        repartition_by_keys(tamper_events, ["event_id"], tamper_events.count()),
        "targa_hmac",
    )
    outages = pair_outages(events).where(col("outage_seconds") >= _LONG_OUTAGE_SECONDS)
    return (
        outages.unionByName(alerts, allowMissingColumns=True)
        .groupBy("targa_hmac")
        .agg(
            count("lost_at").alias("long_outages"),
            count("event_id").alias("tamper_alerts"),
        )
    )


def _compute_odometer_signals(days: DataFrame, checks: DataFrame) -> DataFrame:
    """Count each plate's ``terms`` and estimate unrecorded km from its median odometer rate.

    Only the time from each activation to the term's last report counts, since the odometer also
    runs while no box is installed.
    """
    plate_window = Window.partitionBy("targa_hmac").orderBy("checked_on")
    odometer_diff = col("odometer_km") - lag("odometer_km").over(plate_window)
    elapsed_days = datediff("checked_on", lag("checked_on").over(plate_window))
    intervals = get_latest_valid_checks(checks).withColumn(
        "pace", odometer_diff / elapsed_days
    )
    valid_intervals = intervals.where(col("pace").between(0, _MAX_ODOMETER_KM_PER_DAY))
    median_rates = valid_intervals.groupBy("targa_hmac").agg(
        median("pace").alias("pace")
    )

    term_totals = days.groupBy("targa_hmac", "data_attivazione").agg(
        F.max("km_repaired").alias("km"),
        greatest(datediff(F.max("di_datafile"), "data_attivazione"), lit(0)).alias(
            "days"
        ),
    )
    plate_totals = term_totals.groupBy("targa_hmac").agg(
        count("*").alias("terms"), F.sum("km").alias("km"), F.sum("days").alias("days")
    )
    shortfall = F.round(col("pace") * col("days") * _EXPECTED_SHARE - col("km"))
    unrecorded_km = greatest(shortfall, lit(0)).alias("unrecorded_km")
    return plate_totals.join(median_rates, "targa_hmac", "left").select(
        "targa_hmac", "terms", unrecorded_km
    )


@job
def tamper_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank vehicles by tampering signals: frozen counters, outages, restarts, odometer gaps."""
    return score_tampering(
        read_snapshots(spark, data_dir),
        read_table(spark, data_dir, "box_events"),
        read_table(spark, data_dir, "odometer_checks"),
    )
