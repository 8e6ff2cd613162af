"""Landing jobs: quarantine, idempotent reruns, the stored panel and reading CSV."""

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from helpers import assert_same_rows, rows
from panelkit.plans import indicators, ingest
from panelkit.plans.cases import tidy_cases
from panelkit.sources import schemas
from panelkit.sources.csv import has_line_breaks, scan_csv, scan_csv_inferred, scan_csv_lines, write_csv


def test_case_ingest_quarantines_and_reruns_to_the_same_table(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    out = f"{scratch}/cases"
    landed = ingest.ingest_case_wide(spark, folder, out)
    first = rows(landed)
    quarantine = ingest.rejected_cases(spark, folder, out)
    wide = spark.read.parquet(f"{folder}/case_wide.parquet")
    assert quarantine.count() == wide.where("country IS NULL OR year IS NULL").count()
    assert set(r[0] for r in rows(quarantine.select("reason").distinct())) <= {"no_country", "no_year", "no_country_no_year"}
    second = rows(ingest.ingest_case_wide(spark, folder, out))
    assert_same_rows(first, second)
    assert_same_rows(first, rows(tidy_cases(spark, folder)))
    assert all("/year=" in path for path in landed.inputFiles())


def test_stored_panel_is_written_sorted_and_released(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    with ingest.stored_panel(spark, folder, f"{scratch}/panel") as panel:
        assert panel.is_cached
        n = panel.count()
        first = panel.orderBy(F.col("Country").asc_nulls_last(), "Year", "ISO3").first()
    assert not panel.is_cached
    stored = ingest.materialized_panel(spark, folder, f"{scratch}/panel")
    assert stored.count() == n
    in_order = [(r["Country"] is None, r["Country"] or "", r["Year"]) for r in stored.collect()]
    assert in_order == sorted(in_order)
    assert tuple(first) == tuple(stored.orderBy(F.col("Country").asc_nulls_last(), "Year", "ISO3").first())


def test_csv_types_are_inferred_after_nulling_tokens(spark, scratch):
    # made-up rows shaped like small spreadsheet exports: dotted quoted headers, bare decimals, gaps
    path = f"{scratch}/csv"
    os.makedirs(path)
    with open(f"{path}/part-0.csv", "w", newline="") as fh:
        fh.write('"sepal.length","Annual Income (k$)",Country,Age\r\n')
        fh.write(".2,15,France,44\r\n")
        fh.write("3,,Spain,NA\r\n")
        fh.write('5.1,16,"Germany, West",27\r\n')
    df = scan_csv_inferred(spark, path)
    assert [f.dataType.simpleString() for f in df.schema] == ["double", "int", "string", "int"]
    assert rows(df) == [(0.2, 15, "France", 44), (3.0, None, "Spain", None), (5.1, 16, "Germany, West", 27)]


def _typed(*fields):
    return T.StructType([T.StructField(name, kind) for name, kind in fields])


def test_csv_lines_are_shared_out_and_bad_ones_set_aside(spark, scratch):
    # made-up rows: a short line, a long one and a number that isn't one
    with open(f"{scratch}/t.csv", "w") as out:
        out.write("name,n\n" + "".join(f'"a ""{k}""",{k}\n' for k in range(2000)) + 'short\n"x, y",1,2\nz,many\nNA,NULL\n')
    schema = _typed(("name", T.StringType()), ("n", T.IntegerType()))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        found, malformed = scan_csv_lines(spark, f"{scratch}/t.csv", schema)
        assert found.rdd.getNumPartitions() > 3
        assert sorted(r["line"] for r in malformed.collect()) == ['"x, y",1,2', "short", "z,many"]
        assert_same_rows(rows(found), [(f'a "{k}"', k) for k in range(2000)] + [(None, None)])
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_csv_read_line_by_line_equals_the_whole_read(spark, data_root, scratch):
    cases = spark.read.parquet(f"{data_root}/sf0.001/case_wide.parquet")
    write_csv(cases, f"{scratch}/cases")
    assert not has_line_breaks(cases)
    whole = scan_csv(spark, f"{scratch}/cases", schemas.CASE_WIDE)
    assert_same_rows(rows(scan_csv(spark, f"{scratch}/cases", schemas.CASE_WIDE, line_breaks=False)), rows(whole))
    assert has_line_breaks(spark.createDataFrame([("a", None), (None, "b\rc")], "x string, y string"))


def test_cases_are_dealt_by_year_into_tasks_of_bounded_size(spark):
    """Half of the rows are of one year, which is split; the other years stay together."""
    wide = spark.range(2000).selectExpr("concat('c', id) AS country", "'' AS iso2", "'' AS iso3", "IF(id % 2 = 0, 2000, 1990 + id % 9) AS year", "id AS new_sp_m014")
    dealt = ingest.by_year(wide.union(wide.limit(1).selectExpr("NULL", "iso2", "iso3", "year", "new_sp_m014")), rows=200)
    parts = dealt.groupBy(F.spark_partition_id().alias("part")).agg(F.count(F.lit(1)).alias("n"), F.count_distinct("year").alias("years")).collect()
    assert sum(p["n"] for p in parts) == 2000
    assert max(p["n"] for p in parts) < 500 and max(p["years"] for p in parts) <= 5


def test_series_panel_tasks_grow_in_number_not_in_size(spark, scratch, monkeypatch):
    monkeypatch.setattr(indicators, "ROWS_A_TASK", 10)
    table = spark.range(400).selectExpr("concat('e', id % 200) AS economy", "IF(id < 200, 'a', 'b') AS series", "CAST(id AS DOUBLE) AS YR2000", "CAST('NaN' AS DOUBLE) AS YR2001")
    table.write.parquet(f"{scratch}/indicator_extract.parquet")
    panel = indicators.series_panel(spark, scratch)
    assert panel.rdd.getNumPartitions() > 40
    assert {tuple(r) for r in panel.collect()} == {(f"e{i}", 2000, float(i), 200.0 + i) for i in range(200)}
