"""The daily job as nine materialized stages, for audits and resumable runs.

It publishes the same rows as :func:`boxledger.plans.report.build_report`, but writes every row
nine times. Use it only when the intermediate tables are needed. The stages are bucketed by
vehicle, so rows of non-skewed vehicles are shuffled only once, before the first stage is written.

The lifecycle rules change only dates, so stages 5-8 omit the counter columns. Their rows reference
stage 4 by vehicle and ``position``, and stage 9 joins on that key. Stage 9 also aggregates stage 8
once, to one row per term and set of dates, and derives totals and completion from the result.
"""

from collections.abc import Callable
from contextlib import suppress
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id

from boxledger.jobs import job
from boxledger.operators.joins import hint_lookup_join, join_one_to_one
from boxledger.operators.series import (
    NO_SKEWED_KEYS,
    SkewedKeys,
    SeriesSpec,
    count_skewed_rows,
    find_skewed_keys,
    apply_per_skewed_series,
)
from boxledger.operators.tasks import (
    repartition_by_keys,
    get_rows_per_task,
    get_task_count,
)
from boxledger.plans import cleaning, revocations, terms
from boxledger.plans.distance import LEDGER_ORDER, add_distance
from boxledger.plans.outline import apply_to_ends
from boxledger.plans.report import project_report
from boxledger.schema import CONTRACT_KEY, LIFECYCLE_DATES, VEHICLE_KEY
from boxledger.scheme import RUN_DATE
from boxledger.session import bind_to_session, create_scratch_session
from boxledger.sources.folders import checkpoint, resolve_target_folder
from boxledger.sources.reports import Coverage, ReportTables, count_loads
from boxledger.sources.stages import (
    BucketedStage,
    get_run_folder,
    write_bucketed_table,
    sum_of_hashes,
)
from boxledger.sources.tables import read_source, table_path

_FIRST_STAGE = "1_gated_rows"
_LEDGER_STAGE = "4_distance"
_READING_KEY = (*VEHICLE_KEY, "position")
_LIFECYCLE_COLUMNS = (
    *CONTRACT_KEY,
    *LIFECYCLE_DATES,
    "position",
    "di_datafile",
    "km_tot_cumulati",
)

# Duplicate report rows share these columns. Doubles are excluded, as they force another shuffle.
_REPARTITION_COLUMNS = (*CONTRACT_KEY, *LIFECYCLE_DATES, "di_datafile", "di_filename")


class SimulatedStageFailure(RuntimeError):
    """Raised to fail a stage deliberately when testing restart recovery."""


class _StageTransform(NamedTuple):
    """The transforms that build a stage from the previous one, for non-skewed and skewed vehicles.

    ``columns`` are selected from the previous stage. Each vehicle's rows are sorted by ``order``
    on write, or left unsorted if it is empty.
    """

    ordinary: Callable[[DataFrame], DataFrame]
    crowded: Callable[[DataFrame], DataFrame]
    order: tuple[str, ...] = ()
    columns: tuple[str, ...] = ("*",)


def _build_stages(
    run_date: date, crowded: SkewedKeys, num_buckets: int, ledger_stage: BucketedStage
) -> dict[str, _StageTransform]:
    clean = partial(cleaning.clean_snapshots, run_date=run_date)

    def build_lifecycle_stage(
        rule: Callable[..., DataFrame], looks_back: bool = False
    ) -> _StageTransform:
        apply_rule = partial(rule, crowded=NO_SKEWED_KEYS)
        apply_rule_to_ends = partial(
            apply_to_ends, rule=apply_rule, looks_back=looks_back
        )
        return _StageTransform(
            apply_rule, apply_rule_to_ends, columns=_LIFECYCLE_COLUMNS
        )

    def hint_bucketed_join(metrics_df: DataFrame) -> DataFrame:
        # Term rows compress so well on disk that Spark would broadcast oversized tables. A hash
        # join cannot spill, so it is only safe when buckets are sized by row count.
        return metrics_df.hint(
            "shuffle_hash" if get_rows_per_task(metrics_df.sparkSession) else "merge"
        )

    def join_metrics(df: DataFrame) -> DataFrame:
        merged_df = terms.merge_served_days(df)
        merged_df = write_bucketed_table(
            merged_df, VEHICLE_KEY, num_buckets, ledger_stage.table_prefix
        )
        with_totals_df = terms.join_totals(df, hint_bucketed_join, merged_df)
        metrics_df = terms.join_completion(
            with_totals_df, merged_df, hint_bucketed_join
        )
        readings_df, _ = ledger_stage.read()
        return join_one_to_one(readings_df, metrics_df, _READING_KEY)

    def prepare_lookup(metrics_df: DataFrame) -> DataFrame:
        return hint_lookup_join(checkpoint(metrics_df))

    def join_skewed_metrics(df: DataFrame) -> DataFrame:
        merged_df = checkpoint(terms.merge_served_days(df))
        metrics_df = terms.join_completion(
            terms.join_totals(df, prepare_lookup, merged_df), merged_df, prepare_lookup
        )
        _, readings_df = ledger_stage.read()
        return join_one_to_one(
            readings_df, metrics_df, _READING_KEY, crowded.crowded_rows
        )

    return {
        _FIRST_STAGE: _StageTransform(
            lambda df: clean(df).repartition(num_buckets, *VEHICLE_KEY),
            clean,
            ("di_datafile",),
        ),
        "2_parsed_counters": _StageTransform(
            cleaning.parse_counters, cleaning.parse_counters
        ),
        "3_totals": _StageTransform(cleaning.total_counters, cleaning.total_counters),
        _LEDGER_STAGE: _StageTransform(
            lambda df: add_distance(df, SeriesSpec(VEHICLE_KEY, LEDGER_ORDER)),
            lambda df: apply_per_skewed_series(
                df, VEHICLE_KEY, LEDGER_ORDER, add_distance, crowded
            ),
        ),
        "5_cleared_revocations": build_lifecycle_stage(
            revocations.clear_box_errors, looks_back=True
        ),
        "6_earliest_join_day": build_lifecycle_stage(revocations.backdate_join_day),
        "7_checked_revocations": build_lifecycle_stage(
            revocations.clear_at_next_activation
        ),
        "8_days_served": build_lifecycle_stage(terms.add_days_served),
        "9_joined_rows": _StageTransform(join_metrics, join_skewed_metrics),
    }


def _create_staging_session(spark: SparkSession) -> SparkSession:
    """Create a scratch session in which joins on the contract key can use vehicle bucketing."""
    session = create_scratch_session(spark)
    session.catalog.setCurrentDatabase(spark.catalog.currentDatabase())
    session.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")
    # Force bucketed scans for row-wise stages too, or each task would sort many buckets on write.
    session.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    return session


def run_in_stages(
    source: str,
    target: ReportTables,
    run_date: date,
    stop_in: int | None = None,
    source_version: str | None = None,
) -> DataFrame:
    """Run the unfinished stages for this source and run date, then publish the report.

    ``stop_in`` simulates a crash for restart testing: the stage with that number is left partially
    written and :class:`SimulatedStageFailure` is raised. Pass a ``source_version`` that changes
    whenever the source does to avoid hashing its rows for change detection.
    """
    source_df = bind_to_session(
        _create_staging_session(target.spark), read_source(target.spark, source)
    )
    version = source_version and f"{source} {source_version}"
    load_stats_df = (
        count_loads(source_df)
        if version
        else count_loads(source_df, sum_of_hashes(source_df))
    )
    run_folder = get_run_folder(load_stats_df, target.folder, run_date, version)
    coverage = Coverage.of(load_stats_df, weight="n_rows")
    first_stage = BucketedStage(run_folder / _FIRST_STAGE, VEHICLE_KEY, target.name)
    if first_stage.folder.is_finished():
        # The first stage already separated the skewed vehicles, so avoid rescanning the source.
        (non_skewed_df, skewed_df), num_buckets = (
            first_stage.read(),
            first_stage.buckets(),
        )
        skewed_keys = count_skewed_rows(skewed_df, VEHICLE_KEY)
    else:
        skewed_keys = find_skewed_keys(source_df, VEHICLE_KEY)
        parallelism = target.spark.sparkContext.defaultParallelism
        num_buckets = get_task_count(target.spark, coverage.n_snapshots) or parallelism
        non_skewed_df, skewed_df = (
            skewed_keys.split(source_df)
            if skewed_keys.crowded_rows
            else (source_df, source_df.limit(0))
        )
    ledger_stage = BucketedStage(run_folder / _LEDGER_STAGE, VEHICLE_KEY, target.name)
    transforms = _build_stages(run_date, skewed_keys, num_buckets, ledger_stage)
    for stage_number, (name, transform) in enumerate(transforms.items(), start=1):
        stage = BucketedStage(run_folder / name, VEHICLE_KEY, target.name)
        if not stage.folder.is_finished():
            non_skewed_df = non_skewed_df.select(*transform.columns)
            skewed_df = skewed_df.select(*transform.columns)
            output_df = transform.ordinary(non_skewed_df)
            if stage_number == stop_in:
                stage.write_ordinary(
                    output_df.where(spark_partition_id() == 0), num_buckets
                )
                raise SimulatedStageFailure(name)
            stage.write_ordinary(output_df, num_buckets, transform.order)
            skewed_output_df = (
                transform.crowded(skewed_df)
                if skewed_keys.crowded_rows
                else output_df.limit(0)
            )
            # Combining partial sums widens their types, so cast back to the stage's schema.
            stage.write_crowded(
                skewed_output_df.select(
                    [col(c).cast(dtype) for c, dtype in output_df.dtypes]
                )
            )
            stage.mark_finished(num_buckets)
        (non_skewed_df, skewed_df), num_buckets = stage.read(), stage.buckets()
    skewed_output_df = repartition_by_keys(
        project_report(skewed_df), _REPARTITION_COLUMNS, skewed_keys.crowded_rows
    )
    report_df = (
        project_report(non_skewed_df).distinct().union(skewed_output_df.distinct())
    )
    return target.publish(report_df, run_date, coverage)


@job
def staged_report_restart(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    target: str | None = None,
    stop_in: int = 5,
) -> DataFrame:
    """Simulate a failure in one stage, then resume the staged job and publish the report."""
    source = table_path(data_dir, "box_snapshots")
    tables = ReportTables(spark, resolve_target_folder(spark, target), "staged_report")
    with suppress(SimulatedStageFailure):
        run_in_stages(source, tables, run_date, stop_in)
    return run_in_stages(source, tables, run_date)
