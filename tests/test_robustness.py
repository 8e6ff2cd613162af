"""Late files, late records, damaged files and odd cells."""

import datetime as dt
import glob
import os

from panelkit.operators.enrich import decode_with_fallback
from panelkit.operators.nested import child_count
from panelkit.plans.trends import cluster_trajectories, trajectory_features
from panelkit.sources import schemas
from panelkit.sources.csv import scan_csv
from panelkit.sources.loaders import load_code_labels, load_or_empty
from panelkit.streaming.observations import release_counts_by_day
from pyspark.sql import functions as F
from pyspark.sql import types as T


def test_late_records_and_old_files_are_counted(spark, scratch):
    now = dt.datetime(2020, 6, 10)
    late = now - dt.timedelta(days=6)
    landing, state = f"{scratch}/landing", f"{scratch}/state"

    def land(value, loaded_at):
        row = ("AAA", "S", "YR2015", value, dt.datetime(2020, 6, 1), loaded_at)
        spark.createDataFrame([row], schemas.INDICATOR_OBS).write.mode("append").parquet(f"{landing}/indicator_obs.parquet")

    land(1.0, now)
    release_counts_by_day(spark, landing, state=state)
    before = set(glob.glob(f"{landing}/indicator_obs.parquet/*"))
    land(2.0, late)
    month_ago = dt.datetime.now().timestamp() - 30 * 86400
    for path in set(glob.glob(f"{landing}/indicator_obs.parquet/*")) - before:
        os.utime(path, (month_ago, month_ago))
    counted = release_counts_by_day(spark, landing, state=state).collect()
    assert [(r["day"], r["n_records"]) for r in counted] == [(dt.date(2020, 6, 1), 2)]


def test_damaged_files_give_empty_tables(spark, scratch):
    for name in ("economy_meta", "region_label", "income_label"):
        with open(f"{scratch}/{name}.parquet", "wb") as out:
            out.write(b"no parquet at all" * 20)
    assert load_or_empty(spark, f"{scratch}/economy_meta.parquet", schemas.ECONOMY_META).collect() == []
    assert load_code_labels(spark, scratch).collect() == []


def test_absent_code_column_decodes_to_blank_and_null_stays(spark):
    labels = spark.createDataFrame([("A", "Alpha")], "code string, label string")
    df = spark.createDataFrame([("A",), ("B",), ("",), (None,)], "c string")
    assert [r["out"] for r in decode_with_fallback(df, "absent", labels, "out").collect()] == [""] * 4
    assert {r["c"]: r["out"] for r in decode_with_fallback(df, "c", labels, "out").collect()} == {"A": "Alpha", "B": "B", "": "", None: None}


def test_null_array_counts_zero_with_ansi_off(spark):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        df = spark.createDataFrame([(None,), ([],), (["x"],)], "a array<string>")
        assert [r[0] for r in df.select(child_count(F.col("a"))).collect()] == [0, 0, 1]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_quoted_line_breaks_stay_in_the_cell(spark, scratch):
    with open(f"{scratch}/t.csv", "w") as out:
        out.write('name,n\n"two\nlines",1\nNA,2\n')
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("n", T.IntegerType())])
    assert [tuple(r) for r in scan_csv(spark, f"{scratch}/t.csv", schema).collect()] == [("two\nlines", 1), (None, 2)]


def test_every_economy_is_returned_by_the_clustering(spark):
    data = [(code, code, 2000 + y, float(y * s + 5)) for code, s in (("AAA", 1), ("BBB", 2), ("CCC", 0)) for y in range(6)]
    data += [("DDD", "DDD", 2000, 1.0), ("EEE", "EEE", 2000, None)]
    panel = spark.createDataFrame(data, "ISO3 string, Country string, Year int, CO2_PerCapita double")
    got = {r["ISO3"]: r["cluster"] for r in cluster_trajectories(trajectory_features(panel), k=2).collect()}
    assert set(got) == {"AAA", "BBB", "CCC", "DDD", "EEE"}
    assert got["DDD"] is None and got["EEE"] is None and got["AAA"] is not None
