"""From raw documents to a training mix, in five stages.

Each stage takes the session, the documents and the folder with the other
tables, and returns the documents that go on, with all their columns.  Columns
besides ``doc_id, text, source`` and ``n_chars`` may have any name.  Null and empty
texts stay unless a stage says otherwise, repeated rows count one by one, and an
empty table gives an empty one.  ``run`` writes every stage's
result to the session's shared folder before the next one reads it, so a lost
executor costs one stage at most.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.names import col
from panelkit.llm.decontaminate import contamination
from panelkit.llm.mixing import mix, with_draws
from panelkit.llm.quality import THRESHOLD, train_net, with_quality
from panelkit.llm.secret_scan import redacted
from panelkit.llm.shingle_join import near_duplicates
from panelkit.llm.sizes import kept, small_side
from panelkit.session import shared_folder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
USED = ("doc_id", "text", "source", "n_chars")


def _apart(stage: Stage) -> Stage:
    """Give the documents' own columns names that no stage uses while ``stage`` works, and return them as they were."""

    @functools.wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        inner = {name: name if name in USED else f"_own_{place}" for place, name in enumerate(docs.columns)}
        done = stage(spark, docs.select(*[col(name).alias(inside) for name, inside in inner.items()]), folder)
        new = [name for name in done.columns if name not in inner.values() and name not in inner]
        return done.select(*[F.col(inside).alias(name) for name, inside in inner.items()], *new)

    return run


@_apart
def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose quality score reaches the threshold; the classifier learns from the labelled ones."""
    net = train_net(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return with_quality(docs, net).where(F.col("score") >= THRESHOLD).select(*docs.columns)


@_apart
def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of every group of near-duplicates one row: that with the smallest id, null last.

    Groups share 80 % of their runs of five words.  Rows count one by one,
    whatever their ids; those without words belong to no group.
    """
    keyed = docs.withColumn("_key", F.xxhash64(*docs.columns, *[F.col(c).isNull() for c in docs.columns]))  # only equal rows share a key
    found = near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text")).where("n_shingles > 0")
    found = kept(found.groupBy(F.col("doc_id").alias("_key"), F.col("component_id").alias("_group")).agg(F.count(F.lit(1)).alias("_n")))
    groups = small_side(kept(found.groupBy("_group").agg(F.sum("_n").alias("_rows")).where("_rows > 1").select("_group")))
    members = kept(found.join(groups, "_group"))
    ids = keyed.select("_key", "doc_id").join(small_side(members), "_key")
    first = ids.groupBy("_group").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_key", "_n")).alias("_first"))
    first = kept(first.select("_first._key", "_first._n"))
    others = members.select("_key").join(small_side(first.where("_n = 1")), "_key", "left_anti")
    single = keyed.join(small_side(kept(others)), "_key", "left_anti")
    repeated = keyed.join(small_side(first.where("_n > 1").select("_key")), "_key", "left_semi").dropDuplicates(["_key"])
    return single.select(*docs.columns).union(repeated.select(*docs.columns))


@_apart
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).where("n_hit = 0").select(*docs.columns)


@_apart
def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets masked and ``n_chars`` counted anew."""
    masked = redacted(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


@_apart
def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mix: a row per copy (``copy`` = 1, 2, ...) of every document taken.

    Documents that have a column ``copy`` keep it, and the copies are not numbered.
    """
    mixed = mix(with_draws(docs)).where("copies > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*docs.columns, "copy")


STAGES: list[tuple[str, Stage]] = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    written = f"{shared_folder(spark)}/corpus/{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{written}/{name}")
        docs = spark.read.parquet(f"{written}/{name}")
    return docs
