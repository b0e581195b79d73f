"""Raw flight records to the cleaned, enriched, outlier-free model-ready table.

Stages, in order (the order changes results, so it is fixed):

1. completed: flights neither cancelled nor diverted, 17 columns.
2. route_imputed: null CRSElapsedTime takes its route's rounded mean;
   routes that never report one are dropped.
3. enriched: exact joins to aircraft (rows with build year and maker) and to
   airports as origin and destination (rows with city and state); unmatched
   flights are dropped. Written as a checkpoint, and reused by a rerun.
4. cleaned: text trimmed ('None' becomes null), repeated rows removed, maker
   lower-cased, rows with a label and null or non-negative aircraft age kept.
   Written, with unknown ages still null.
5. complete: unknown ages filled with the lower median age, rows non-null in
   the 11 profiling measures. Derived from the cleaned table when it is read.
6. model_ready: Mahalanobis outliers over the 11 measures removed; the 14
   model columns written as Parquet.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.columns import asset_age, hour_of_hhmm, is_weekend
from tarmac.operators.cleaning import (
    deduplicate, drop_leakage, keep_completed, require_non_null, sanitize_strings,
)
from tarmac.operators.enrich import enrich, enrich_roles, prepare_dimension, require_matches
from tarmac.operators.impute import apply_group_means, fit_group_means, impute_group_mean, lower_median
from tarmac.operators.outliers import fit_mahalanobis, remove_outliers
from tarmac.sources.contracts import require_rows
from tarmac.sources.files import write_parquet
from tarmac.sources.schema import (
    COMPLETED_COLUMNS, ENRICHED_COLUMNS, MODEL_COLUMNS, STATUS_COLUMNS, TRAINING_MEASURES,
)
from tarmac.storage import frame_fingerprint, is_complete_output, latest_version

STAGES = ("raw", "completed", "route_imputed", "enriched", "cleaned", "complete", "model_ready")

ROUTE_KEYS = ("Origin", "Dest")

AIRPORT_ROLE_COLUMNS = (("city", "City"), ("state", "State"), ("lat", "Lat"), ("long", "Long"))


def completed_flights(flights: DataFrame) -> DataFrame:
    """Completed flights without leakage and status columns (17 columns, values unchanged)."""
    return drop_leakage(keep_completed(flights)).drop(*STATUS_COLUMNS).select(*COMPLETED_COLUMNS)


def aircraft_dimension(planes: DataFrame) -> DataFrame:
    """Aircraft rows having both a build year and a maker: (tailnum, PlaneYear, PlaneManufacturer)."""
    return prepare_dimension(planes, ["year", "manufacturer"],
                             {"tailnum": "tailnum", "year": "PlaneYear", "manufacturer": "PlaneManufacturer"})


def airport_dimension(airports: DataFrame) -> DataFrame:
    """Airport rows having both a city and a state: (iata, city, state, lat, long)."""
    return prepare_dimension(airports, ["city", "state"],
                             {"iata": "iata", "city": "city", "state": "state", "lat": "lat", "long": "long"})


def impute_route_elapsed(completed: DataFrame) -> DataFrame:
    return impute_group_mean(completed, "CRSElapsedTime", ROUTE_KEYS)


def enrich_training(imputed: DataFrame, planes: DataFrame, airports: DataFrame,
                    keep_unmatched: bool = False) -> DataFrame:
    """Exact, untrimmed lookups of aircraft and both airports; unmatched flights dropped."""
    out = enrich(imputed, aircraft_dimension(planes), "TailNum", "tailnum")
    out = enrich_roles(out, airport_dimension(airports), "iata", {"Origin": "Origin", "Dest": "Dest"},
                       AIRPORT_ROLE_COLUMNS)
    if keep_unmatched:
        return out
    return require_matches(out, ["PlaneYear", "Origin_City", "Dest_City"])


def derive_features(enriched: DataFrame) -> DataFrame:
    """PlaneAge, DepHour and IsWeekend, then the 27 enriched columns in order."""
    out = enriched.withColumns({
        "PlaneAge": asset_age("Year", "PlaneYear"),
        "DepHour": hour_of_hhmm("CRSDepTime"),
        "IsWeekend": is_weekend("DayOfWeek"),
    })
    return out.select(*ENRICHED_COLUMNS)


def clean_enriched(enriched27: DataFrame) -> DataFrame:
    """Trim text and null 'None', drop repeated rows, lower-case the maker, keep rows with
    a label and a null or non-negative aircraft age. Unknown ages are still null."""
    out = deduplicate(sanitize_strings(enriched27))
    out = out.withColumn("PlaneManufacturer", F.lower(F.trim(F.col("PlaneManufacturer"))))
    return out.filter(F.col("ArrDelay").isNotNull()
                      & (F.col("PlaneAge").isNull() | (F.col("PlaneAge") >= 0)))


def complete_rows(cleaned: DataFrame) -> DataFrame:
    """Cleaned rows with unknown ages filled by the lower median age, if complete in the 11 measures."""
    median = lower_median(cleaned, "PlaneAge").first()["median"]
    filled = cleaned.withColumn("PlaneAge", F.coalesce(F.col("PlaneAge"), F.lit(median).cast("int")))
    return require_non_null(filled, TRAINING_MEASURES)


def model_columns(df: DataFrame, label_type: str = "double") -> DataFrame:
    return df.select(*[F.col(c).cast(label_type if c == "ArrDelay" else t).alias(c) for c, t in MODEL_COLUMNS])


@dataclass
class TrainingTable:
    """Locations of the tables a training-table build writes."""
    root: str

    @property
    def enriched(self) -> str:
        return f"{self.root}/enriched"

    @property
    def cleaned(self) -> str:
        return f"{self.root}/cleaned"

    @property
    def model_ready(self) -> str:
        return f"{self.root}/model_ready"

    @property
    def stage_counts(self) -> str:
        return f"{self.root}/stage_counts"


def _count(obs: Observation) -> int:
    return int(obs.get["rows"])


def _observed(df: DataFrame, name: str, observations: dict) -> DataFrame:
    obs = Observation(name)
    observations[name] = obs
    return df.observe(obs, F.count(F.lit(1)).alias("rows"))


def _write_counts(spark: SparkSession, counts: dict[str, int], stages, path: str) -> str:
    rows = [(s, counts.get(s)) for s in stages]
    return write_parquet(spark.createDataFrame(rows, "stage string, rows bigint").coalesce(1), path)


def build_training_table(spark: SparkSession, flights: DataFrame, planes: DataFrame,
                         airports: DataFrame, out: TrainingTable, p: float = 0.999) -> DataFrame:
    """Run the whole build, writing each checkpoint under `out`, and return the model-ready table.

    Every table is written as a new version (nothing earlier is deleted).
    When an enriched checkpoint of the same inputs exists with its stage
    counts, as after a stopped run, the build resumes from it. Stage row counts are gathered with
    observed metrics in the result stages of the writes, so counting costs
    no extra pass and a retried task is not counted twice; they are written
    to `out.stage_counts`. Raises when a stage leaves no row, or when the
    covariance is singular.
    """
    counts: dict[str, int] = {}
    inputs = frame_fingerprint(spark, [flights, planes, airports])
    enriched_path = latest_version(spark, out.enriched)
    counts_path = None if enriched_path is None else \
        f"{out.root}/enriched_counts/{inputs}/{enriched_path.rsplit('/', 1)[-1]}"
    if counts_path is not None and is_complete_output(spark, counts_path):
        for r in spark.read.parquet(counts_path).collect():
            counts[r["stage"]] = r["rows"]
    else:
        obs: dict[str, Observation] = {}
        # Route means come from an unobserved copy of the plan, so the jobs that fit and
        # size them do not fire the observed counts of the main write.
        means = fit_group_means(completed_flights(flights), "CRSElapsedTime", ROUTE_KEYS)
        raw = _observed(flights, "raw", obs)
        completed = _observed(completed_flights(raw), "completed", obs)
        imputed = _observed(apply_group_means(completed, means, "CRSElapsedTime", ROUTE_KEYS),
                            "route_imputed", obs)
        enriched = _observed(enrich_training(imputed, planes, airports), "enriched", obs)
        enriched_path = write_parquet(enriched, out.enriched)
        counts.update({name: _count(o) for name, o in obs.items()})
        counts_path = f"{out.root}/enriched_counts/{inputs}/{enriched_path.rsplit('/', 1)[-1]}"
        spark.createDataFrame(list(counts.items()), "stage string, rows bigint").coalesce(1) \
            .write.mode("errorifexists").parquet(counts_path)
    enriched = spark.read.parquet(enriched_path)
    require_rows(enriched, "the lookup joins")

    obs = {}
    cleaned_path = write_parquet(_observed(clean_enriched(derive_features(enriched)), "cleaned", obs), out.cleaned)
    cleaned = require_rows(spark.read.parquet(cleaned_path), "cleaning")
    complete = require_rows(complete_rows(cleaned), "the check for missing measures")
    model = fit_mahalanobis(complete, TRAINING_MEASURES)
    kept = _observed(remove_outliers(_observed(complete, "complete", obs), TRAINING_MEASURES, p, model), "model_ready", obs)
    ready_path = write_parquet(model_columns(kept), out.model_ready)
    counts.update({name: _count(o) for name, o in obs.items()})
    _write_counts(spark, counts, STAGES, out.stage_counts)
    return require_rows(spark.read.parquet(ready_path), "outlier removal")


def read_raw_inputs(spark: SparkSession, flight_paths, planes_path: str, airports_path: str,
                    null: str = "NA") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Raw CSV inputs of the build: flight files (plain or bz2) under the declared 29-column
    schema, and the aircraft and airport lists with `null` as the missing-value text.

    Lookup text stays text (build years are parsed later, so a malformed year
    only nulls that row's age); airport coordinates are read as doubles.
    """
    from tarmac.sources.files import scan_csv_typed
    from tarmac.sources.schema import FLIGHT_SCHEMA
    flights = scan_csv_typed(spark, flight_paths, FLIGHT_SCHEMA, null)
    lookups = spark.read.option("header", True).option("nullValue", null)
    planes = lookups.csv(planes_path)
    airports = lookups.csv(airports_path).withColumns({
        "lat": F.col("lat").try_cast("double"), "long": F.col("long").try_cast("double")})
    return flights, planes, airports
