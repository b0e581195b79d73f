"""Streaming jobs: files landing over time, resumption without loss or repeats."""
from tarmac.streaming import jobs


def _land(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def _rows(n, offset, **extra):
    return [{"FlightNum": offset + i, "ArrDelay": (i * 7) % 40 - 10, "Month": 1 + i % 3, **extra} for i in range(n)]


def test_streams_read_a_table_stored_as_a_folder(spark, data_dir, tmp_path):
    from tarmac.queries import streams
    for name in ("planes", "airports", "carriers", "flights"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{data_dir}/sf0.001/{name}.parquet")
    spark.read.parquet(f"{data_dir}/sf0.001/holdout_flights.parquet").repartition(3).write.parquet(str(tmp_path / "holdout_flights.parquet"))
    for query in (streams.stream_carrier_on_time_stats, streams.stream_aircraft_match_rate, streams.stream_prepare_scoring_rows):
        in_folder, in_file = (sorted(map(str, query(spark, base).collect())) for base in (str(tmp_path), f"{data_dir}/sf0.001"))
        assert in_folder == in_file and in_file
