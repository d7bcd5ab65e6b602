"""Operators on training curves with the columns run_id, segment_no, iteration and auc."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.joins import Lookup, join_lookups

# Curves are partitioned into buckets of this many iterations, so no task has to hold an entire long run.
STEPS_PER_BUCKET = 10_000


def concat_segments(curves: DataFrame) -> DataFrame:
    """Concatenate each run's segments by adding resume_point (the segment's offset) and overall_iteration."""
    lengths = curves.groupBy("run_id", "segment_no").agg(
        F.expr("max(iteration) + 1L AS length")
    )
    resume_points = lengths.selectExpr(
        "run_id",
        "segment_no",
        "sum(length) OVER (PARTITION BY run_id ORDER BY segment_no) - length AS resume_point",
    )
    joined = join_lookups(
        curves, Lookup.of_summary(resume_points, ["run_id", "segment_no"])
    )
    return joined.selectExpr("*", "resume_point + iteration AS overall_iteration")


def simulate_early_stopping(
    curves: DataFrame, patiences: Sequence[int], stretch: int = STEPS_PER_BUCKET
) -> DataFrame:
    """For each run and patience, return the step where training would have stopped and the best step until then.

    Steps are 1-based. The best AUC starts at 0 and only a strictly higher AUC is an improvement. A run
    stops after ``patience`` consecutive steps without improvement, or otherwise at its last step.
    """
    outcome = "struct(step, best_step, best_auc)"
    stop_structs = ", ".join(
        f"struct({patience} AS patience, min({outcome}) FILTER (WHERE step - best_step = {patience}) AS early)"
        for patience in patiences
    )
    by_run = _with_running_best(curves, stretch).groupBy("run_id")
    stops = by_run.agg(
        F.expr(f"array({stop_structs}) AS stops"), F.expr(f"max({outcome}) AS last")
    )
    stops = stops.selectExpr("run_id", "last", "inline(stops)").withColumn(
        "stop", F.coalesce("early", "last")
    )
    return stops.selectExpr(
        "run_id",
        "patience",
        "int(nullif(stop.best_step, 0)) AS best_step",
        "if(stop.best_step > 0, stop.best_auc, NULL) AS best_auc",
        "int(stop.step) AS stop_step",
        "early IS NOT NULL AS stopped",
    )


def _with_running_best(curves: DataFrame, stretch: int) -> DataFrame:
    """Return each step with the run's best step and AUC so far, both 0 before the first improvement.

    ``stretch`` is the bucket size in iterations. Steps are compared as (auc, -step) structs, so the
    maximum is the earliest step with the highest AUC.
    """
    keys = ["run_id", "segment_no", "stretch"]
    bucket_window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY iteration)"
    local_best = (
        curves.selectExpr("*", f"iteration div {stretch} AS stretch")
        .selectExpr("*", f"bigint(row_number() {bucket_window}) AS place")
        .selectExpr(
            *keys,
            "place",
            f"max(struct(auc, -place AS back)) {bucket_window} AS record",
        )
    )
    preceding_window = "OVER (PARTITION BY run_id ORDER BY segment_no, stretch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    rebased_best = "struct(record.auc AS auc, record.back - skipped AS back)"
    bucket_prefixes = (
        local_best.groupBy(*keys)
        .agg(F.expr("count(1) AS steps"), F.expr("max(record) AS record"))
        .selectExpr("*", f"coalesce(sum(steps) {preceding_window}, 0) AS skipped")
        .selectExpr(
            *keys,
            "skipped",
            f"max({rebased_best}) {preceding_window} AS earlier_record",
        )
    )
    running_best = (
        f"greatest({rebased_best}, earlier_record, struct(0d AS auc, 0L AS back))"
    )
    steps = local_best.join(bucket_prefixes, keys).selectExpr(
        "run_id", "skipped + place AS step", f"{running_best} AS best"
    )
    return steps.selectExpr(
        "run_id", "step", "-best.back AS best_step", "best.auc AS best_auc"
    )
