"""Which raw flights the training table leaves out, and at which stage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.columns import asset_age, hour_of_hhmm, is_completed
from tarmac.operators.enrich import bounded_broadcast
from tarmac.operators.impute import fit_group_means, lower_median
from tarmac.operators.outliers import fit_mahalanobis, outlier_cutoff
from tarmac.plans.training import ROUTE_KEYS, STAGES, clean_enriched, completed_flights, derive_features, enrich_training
from tarmac.queries.history import FLIGHT
from tarmac.queries.training import ensure_training_table, pre_outlier
from tarmac.sources import tables
from tarmac.sources.schema import TRAINING_MEASURES
from tarmac.storage import read_latest


def rejected_training_flights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw flights of which no row reaches the training table, with the stage that removed the last one.

    Lookups may turn a flight into several rows; it counts as rejected where
    the furthest of them is. Removing repeats rejects nothing, since equal
    rows meet the same end.
    """
    loc = ensure_training_table(spark, base_dir)
    median_age = lower_median(clean_enriched(derive_features(read_latest(spark, loc.enriched))), "PlaneAge").first()["median"]
    model = fit_mahalanobis(pre_outlier(spark, base_dir), TRAINING_MEASURES)

    flights = tables.flights(spark, base_dir)
    means = bounded_broadcast(fit_group_means(completed_flights(flights), "CRSElapsedTime", ROUTE_KEYS).select(
        F.col("Origin").alias("from"), F.col("Dest").alias("to"), F.col("__group_mean").alias("route_mean")))
    rows = flights.withColumns({"row": F.monotonically_increasing_id(), "stored": F.struct(*FLIGHT)})
    routed = rows.join(means, rows.Origin.eqNullSafe(means["from"]) & rows.Dest.eqNullSafe(means["to"]), "left")
    traced = enrich_training(routed, tables.planes(spark, base_dir), tables.airports(spark, base_dir), keep_unmatched=True).withColumns({
        "CRSElapsedTime": F.coalesce(F.col("CRSElapsedTime").cast("double"), "route_mean"),
        "DepHour": hour_of_hhmm("CRSDepTime"),
        "PlaneAge": F.coalesce(asset_age("Year", "PlaneYear"), F.lit(median_age).cast("int"))})

    def missing(*columns: str) -> Column:
        return F.greatest(*[F.col(c).isNull() for c in columns])

    removed_by = {
        "completed": ~F.coalesce(is_completed(), F.lit(False)),
        "route_imputed": F.col("route_mean").isNull(),
        "enriched": missing("PlaneYear", "Origin_City", "Dest_City"),
        "cleaned": F.col("ArrDelay").isNull() | (F.col("PlaneAge") < 0),
        "complete": missing(*TRAINING_MEASURES),
        "model_ready": model.score() > outlier_cutoff(len(TRAINING_MEASURES)),
    }
    # The place in STAGES of the first stage that a row fails; one past the end if none.
    end = F.coalesce(*[F.when(fails, STAGES.index(stage)) for stage, fails in removed_by.items()], F.lit(len(STAGES)))
    return (traced.groupBy("row").agg(F.max(end).alias("end"), F.first("stored").alias("stored"))
            .filter(F.col("end") < len(STAGES))
            .select("stored.*", F.array(*map(F.lit, STAGES))[F.col("end")].alias("rejected_at")))
