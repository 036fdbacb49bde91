"""Where jobs keep their intermediate and output folders.

Jobs that cut lineage, resume after a stop or write side outputs need a folder
every executor can reach. That is the cluster's ``spark.checkpoint.dir``; this
module reads it from the session and only picks a folder of its own when the
setting is absent and the session runs in local mode (as in tests).
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up for local sessions that lack one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="spanstat-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; jobs need a folder shared by all executors"
    )


def job_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/spanstat/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back.

    Cuts the lineage like a checkpoint, which would compute ``df`` twice.
    """
    path = job_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _status(spark: SparkSession, path: str):
    """Spark's file status of a path, or None if there is no such path."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return store.getFileStatus(place) if store.exists(place) else None


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists. A store that can't be read fails the job."""
    return _status(spark, path) is not None


def lasting_folder(spark: SparkSession, name: str, source: str, *parameters, grows: bool = False) -> str:
    """The folder to which every run of a job with this input returns.

    It follows from the job's name, its input path and its parameters, so a run
    after a stop, also one in a new session, finds what the last one left.

    Another input gets another folder. For a job that reads the whole input each
    time, any change makes it another one. With ``grows`` (streams, ingests) new
    files only add to the input, as long as all files of earlier runs are still
    there unchanged.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs need a folder shared by all executors")
        root = os.path.join(tempfile.gettempdir(), "spanstat-jobs")
    base = f"{root.rstrip('/')}/spanstat/{name}-"
    files = _input_files(spark, source)
    if not grows:
        version = files.agg(F.count("*"), F.bit_xor(F.xxhash64(*files.columns))).first()
        return base + _key(source, tuple(version), parameters)
    # Folders of earlier inputs are numbered; each has a list of the files seen so far.
    folder = base + _key(source, parameters)
    turn = 0
    while path_exists(spark, f"{folder}-{turn + 1}/inputs"):
        turn += 1
    seen = spark.read.parquet(f"{folder}-{turn}/inputs") if path_exists(spark, f"{folder}-{turn}/inputs") else None
    if seen is not None and not seen.join(files, files.columns, "left_anti").isEmpty():
        turn, seen = turn + 1, None
    fresh = files if seen is None else files.join(seen, files.columns, "left_anti")
    fresh.write.mode("append").parquet(f"{folder}-{turn}/inputs")
    return f"{folder}-{turn}"


def _key(*parts) -> str:
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:24]


def _input_files(spark: SparkSession, source: str) -> DataFrame:
    """Path, size and time of each file of an input. Their content is not read."""
    if not path_exists(spark, source):
        return spark.createDataFrame([], "path string, length long, modificationTime timestamp")
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(source)
                 .select("path", "length", "modificationTime"))


def broadcast_if_small(df: DataFrame, rows: int = 200_000) -> DataFrame:
    """Mark a checkpointed side table for broadcast if it has few rows, else for a join by sorted keys.

    Left to itself, Spark goes by compressed size. A few MB of repetitive keys can
    be millions of rows, too many for the driver's memory.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df.hint("merge")


def table_path(root: str, table: str) -> str:
    """Path of one Parquet table inside a folder of tables."""
    return f"{root.rstrip('/')}/{table}.parquet"


def stream_path(path: str) -> str:
    """A path a file stream can watch, whether ``path`` names a folder or one file.

    The file stream source lists a folder; a single file is turned into a glob
    that matches exactly that file (its last character as a one-letter class).
    """
    path = path.rstrip("/")
    if not path or path[-1] in "*?]}":
        return path
    return f"{path[:-1]}[{path[-1]}]"
