"""Streaming jobs: the final table equals the batch answer, whatever the batch sizes and restarts."""

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from helpers import assert_same_rows, rows
from panelkit.plans.observations import latest_observations, release_counts_by_day_batch
from panelkit.sources import schemas
from panelkit.streaming.cases import case_totals_stream
from panelkit.streaming.observations import latest_observations_stream, release_counts_by_day
from panelkit.streaming.tables import current_rows, keep_current


def _records():
    t0 = dt.datetime(2020, 1, 1)
    h = dt.timedelta(hours=1)
    return [
        ("AAA", "S", "YR2015", 1.0, t0, t0 + h),
        ("AAA", "S", "YR2015", 1.0, t0, t0 + h),  # exact repeat
        ("AAA", "S", "2015", 2.0, t0 + 5 * h, t0 + 6 * h),  # bare label, newer release
        ("BBB", "S", "YR2016", float("nan"), t0 + 2 * h, t0 + 3 * h),
        ("BBB", "S", "YR2016", 4.0, t0 + h, t0 + 7 * h),  # older release arriving later
        ("CCC", "S", "bad", 9.0, t0, t0 + 8 * h),  # malformed label, skipped
        ("AAA", "S", "YR2015", 0.5, t0 - 30 * 24 * h, t0 + 9 * h),  # very late, old release
    ]


def _land(spark, folder, table, data, schema, start, stop):
    """Append rows [start, stop) as new part files of ``<folder>/<table>.parquet``."""
    for i in range(start, stop):
        spark.createDataFrame([data[i]], schema).write.mode("append").parquet(f"{folder}/{table}.parquet")


def test_latest_values_survive_restarts(spark, scratch):
    data = _records()
    landing, state = f"{scratch}/landing", f"{scratch}/state"
    _land(spark, landing, "indicator_obs", data, schemas.INDICATOR_OBS, 0, 3)
    latest_observations_stream(spark, landing, state=state, max_files_per_trigger=1)
    _land(spark, landing, "indicator_obs", data, schemas.INDICATOR_OBS, 3, len(data))
    streamed = latest_observations_stream(spark, landing, state=state, max_files_per_trigger=2)
    again = latest_observations_stream(spark, landing, state=state)
    batch = latest_observations(spark, landing)
    assert_same_rows(rows(streamed), rows(batch))
    assert_same_rows(rows(again), rows(batch))
    values = {(r[0], r[2]): r[3] for r in rows(streamed)}
    assert values == {("AAA", 2015): 2.0, ("BBB", 2016): None}


def test_release_counts_count_repeats_once(spark, scratch):
    data = _records()
    landing, state = f"{scratch}/landing", f"{scratch}/state"
    _land(spark, landing, "indicator_obs", data, schemas.INDICATOR_OBS, 0, 4)
    release_counts_by_day(spark, landing, state=state, max_files_per_trigger=1)
    _land(spark, landing, "indicator_obs", data, schemas.INDICATOR_OBS, 4, len(data))
    streamed = release_counts_by_day(spark, landing, state=state)
    assert_same_rows(rows(streamed), rows(release_counts_by_day_batch(spark, landing)))
    late = {r[1]: (r[2], r[3]) for r in rows(streamed)}
    assert late[dt.date(2019, 12, 2)] == (1, 1)
    assert late[dt.date(2020, 1, 1)] == (5, 0)


def test_case_totals_stream_matches_batch(spark, scratch, data_root):
    from panelkit.plans.cases import country_case_totals

    source = spark.read.schema(schemas.CASE_WIDE).parquet(f"{data_root}/sf0.001/case_wide.parquet")
    landing, state = f"{scratch}/landing", f"{scratch}/state"
    parts = source.randomSplit([1.0, 1.0, 1.0], seed=5)
    parts[0].write.mode("append").parquet(f"{landing}/case_wide.parquet")
    case_totals_stream(spark, landing, state=state, max_files_per_trigger=1)
    for p in parts[1:]:
        p.write.mode("append").parquet(f"{landing}/case_wide.parquet")
    streamed = case_totals_stream(spark, landing, state=state, max_files_per_trigger=1)
    batch = country_case_totals(spark, landing).select("country", "cases")
    assert_same_rows(rows(streamed), rows(batch))
    assert streamed.agg(F.sum("cases")).first()[0] == batch.agg(F.sum("cases")).first()[0]


def test_a_replayed_batch_counts_once(spark, scratch):
    table, checkpoint = f"{scratch}/table", f"{scratch}/checkpoint"
    schema = "word string, n long"
    land = lambda *words: spark.createDataFrame([(w, 1) for w in words], schema).write.mode("append").parquet(f"{scratch}/words")

    def merge(current, batch, _):
        return current.union(batch).groupBy("word").agg(F.sum("n").alias("n"))

    def failing(current, batch, batch_id):
        merge(current, batch, batch_id).write.mode("overwrite").parquet(f"{table}/version={batch_id}")  # written, then stopped
        raise RuntimeError("stopped")

    def run(with_merge):
        keep_current(spark.readStream.schema(schema).parquet(f"{scratch}/words"), table, checkpoint, T.StructType.fromDDL(schema), with_merge)
        return {r["word"]: r["n"] for r in current_rows(spark, table, T.StructType.fromDDL(schema)).collect()}

    land("a", "b", "a")
    assert run(merge) == {"a": 2, "b": 1}
    earlier = current_rows(spark, table, T.StructType.fromDDL(schema))
    land("a", "c")
    with pytest.raises(StreamingQueryException):
        run(failing)
    assert run(merge) == {"a": 3, "b": 1, "c": 1} == run(merge)
    assert {r["word"]: r["n"] for r in earlier.collect()} == {"a": 2, "b": 1}


def test_no_records_yet(spark, scratch):
    spark.createDataFrame([], schemas.INDICATOR_OBS).write.parquet(f"{scratch}/indicator_obs.parquet")
    for job in (latest_observations_stream, release_counts_by_day):
        assert job(spark, scratch, state=f"{scratch}/{job.__name__}").collect() == []
