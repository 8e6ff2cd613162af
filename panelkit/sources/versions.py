"""Tables that are computed once for each state of their input.

A result is written to a folder of its own, and a note says which state of the
input files it belongs to.  While the files stay the same the stored result is
served without reading them again; when any of them changes, the next call
writes a new version.  Nothing is ever overwritten, so a table handed out
earlier stays readable.  Whoever owns the storage may remove versions that
nobody reads any more: their folder under ``data`` and their note.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit import __version__
from panelkit.session import job_folder
from panelkit.sources.tables import table_path


def input_state(spark: SparkSession, paths: Sequence[str]) -> str:
    """Digest of the names, sizes and times of all files below ``paths``; an absent path counts as such.

    Spark lists the files and adds up their digests; no file is opened.
    """
    mark = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    listed = []
    for place, path in enumerate(paths):
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
        try:
            listed.append(files.load(path).select(F.lit(place).alias("place"), mark.alias("mark")))
        except AnalysisException:
            continue
    if not listed:
        return "none"
    marks = reduce(DataFrame.union, listed).groupBy("place").agg(F.count(F.lit(1)), F.sum("mark"))
    return hashlib.sha1(repr(sorted(map(tuple, marks.collect()))).encode()).hexdigest()


def stored_version(spark: SparkSession, table: str, state: str, write: Callable[[str], None]) -> str:
    """Folder of the version of ``table`` that belongs to ``state``.

    If there is none yet, ``write`` is called with a new folder and fills it.  The
    note is written last, so a version that was interrupted is never served.
    """
    note = f"{table}/notes/{hashlib.sha1(f'{__version__} {state}'.encode()).hexdigest()}"
    try:
        found = spark.read.text(note).first()
        if found:
            return found[0]
    except AnalysisException:
        pass
    folder = f"{table}/data/{uuid.uuid4().hex}"
    write(folder)
    spark.createDataFrame([(folder,)], "folder string").coalesce(1).write.mode("overwrite").text(note)
    return folder


def served(
    spark: SparkSession,
    job: str,
    folder: str,
    tables: Sequence[str],
    write: Callable[[str], None],
    output: str | None = None,
    options: object = None,
) -> str:
    """Folder with the job's result for the present state of the input ``tables`` and for its ``options``."""
    state = input_state(spark, [table_path(folder, name) for name in tables])
    return stored_version(spark, output or job_folder(spark, job, folder), f"{folder} {state} {options!r}", write)
