"""Command line for the batch jobs.

    python -m tarmac.cli train FLIGHTS PLANES AIRPORTS OUT
        Raw flight CSV files (comma-separated list; plain or bz2) and the
        aircraft and airport CSV lists to the model-ready table, then model
        selection; the table, stage counts and selected model go under OUT.

    python -m tarmac.cli score FLIGHTS PLANES MODEL
        Validate a later year's flight file (CSV or Parquet), prepare it,
        score it with a saved model and print rows scored, RMSE and R-squared.

    python -m tarmac.cli predict FLIGHTS PLANES MODEL OUT
        Predict the arrival delay of scheduled flights, whose outcome columns
        may be empty, and store the predictions as Parquet under OUT.

The same module runs under spark-submit. Any error ends the run with a
failure status, and the session is stopped at the end either way.
"""

from __future__ import annotations

import logging
import sys

from pyspark.sql import DataFrame, SparkSession

from tarmac.sources.contracts import SchemaMismatchError
from tarmac.sources.files import csv_header_report, scan_csv_typed
from tarmac.sources.schema import FLIGHT_SCHEMA


def _read(spark: SparkSession, path: str, schema=None) -> DataFrame:
    paths = path.split(",")
    if all(p.endswith((".csv", ".csv.bz2")) for p in paths):
        if schema is not None:
            bad = [r for r in csv_header_report(spark, paths, schema) if r[3] != "ok"]
            if bad:
                raise SchemaMismatchError("header check failed: " + ", ".join(f"{r[0]} ({r[3]})" for r in bad))
            return scan_csv_typed(spark, paths, schema)
        return spark.read.option("header", True).csv(paths)
    return spark.read.parquet(*paths)


def train(spark: SparkSession, flights: str, planes: str, airports: str, out: str) -> None:
    from tarmac.plans.selection import train_and_select
    from tarmac.plans.training import TrainingTable, build_training_table, read_raw_inputs
    f, p, a = read_raw_inputs(spark, flights.split(","), planes, airports)
    table = build_training_table(spark, f, p, a, TrainingTable(out))
    board, _ = train_and_select(table, model_path=out + "/delay_model")
    for row in board.collect():
        print(row.asDict())


def score(spark: SparkSession, flights: str, planes: str, model: str) -> None:
    from tarmac.plans.evaluation import score_and_evaluate
    row = score_and_evaluate(_read(spark, flights, FLIGHT_SCHEMA), _read(spark, planes), model).first()
    print(f"rows scored: {row['rows_scored']}\nRMSE: {row['rmse']:.4f} minutes\nR2: {row['r2']}")


def predict(spark: SparkSession, flights: str, planes: str, model: str, out: str) -> None:
    from tarmac.plans.evaluation import predict_upcoming
    print("predictions:", predict_upcoming(_read(spark, flights, FLIGHT_SCHEMA), _read(spark, planes), model, out))


def main(argv: list[str] | None = None) -> int:
    args = sys.argv[1:] if argv is None else argv
    commands = {"train": (train, 4), "score": (score, 3), "predict": (predict, 4)}
    if not args or args[0] not in commands or len(args) - 1 != commands[args[0]][1]:
        print(__doc__, file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName(f"tarmac-{args[0]}").getOrCreate()
    try:
        commands[args[0]][0](spark, *args[1:])
        return 0
    except Exception:
        logging.getLogger(__name__).exception("%s failed", args[0])
        return 1
    finally:
        spark.stop()


if __name__ == "__main__":
    sys.exit(main())
