"""Find what a warehouse stores but no longer refers to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.plans.store import Warehouse


def _place(path: Column) -> Column:
    """A path without its file system, which may be written in several ways or left out."""
    return F.regexp_replace(path, "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")


def unreferenced_folders(warehouse: Warehouse) -> DataFrame:
    """Folders of old batches, table copies and checkpoints that the current checkpoint does not refer to.

    Returns ``kind`` (``batch``, ``copy`` or ``checkpoint``), ``folder``, ``files``, ``bytes`` and
    ``last_written``.  Nothing is deleted.  A load that is still running has written its batch
    before it commits, so leave folders alone that are younger than the longest load; so may
    readers still use a copy that was current when they began.

    Only file names and sizes are read.
    """
    spark, control = warehouse.spark, warehouse.control
    used = {f.rsplit("/", 1)[0] for f in control.stored().inputFiles()}
    for row in control.rows().values():
        used |= {row["TargetPath"], *[d["path"] for d in row["Deltas"] or []]}
    used_places = spark.createDataFrame([(p,) for p in used if p], "used string").select(_place(F.col("used")).alias("used"))

    kinds = {"_staging": "batch", "_control": "checkpoint"}
    names = ",".join([*kinds, *control.rows()])
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(f"{warehouse.root}/{{{names}}}")
        .select(F.regexp_extract("path", "^(.*)/[^/]+$", 1).alias("folder"), "length", "modificationTime")
    )
    folders = files.groupBy("folder").agg(
        F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"), F.max("modificationTime").alias("last_written")
    )
    kind = F.lit("copy")
    for name, said in kinds.items():
        kind = F.when(F.contains("folder", F.lit(f"/{name}/")), said).otherwise(kind)
    return folders.join(F.broadcast(used_places), _place(F.col("folder")) == F.col("used"), "left_anti").select(
        kind.alias("kind"), "folder", "files", "bytes", "last_written"
    )
