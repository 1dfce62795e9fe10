"""Targets stored as bucketed tables, so that merges never shuffle them.

A bucketed table lies in a fixed number of files by a hash of its key.  A batch is dealt in
the same way when it is merged; each task then joins one bucket of the target with its part
of the batch.  The merged table is written bucket by bucket as the next version.  This pays
where a large target takes large batches; small ones are better kept as deltas.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.merge import STRICT, UPSERT, merge_cdc, merge_upsert
from tidemark.spec import TableSpec


@dataclass(frozen=True)
class BucketedTable:
    """One version of a bucketed target: its name in the session's catalog and its folder.

    Spark knows a table's buckets from its catalog.  A session that lacks the name gets the
    table back with :meth:`attach`.
    """

    spec: TableSpec
    name: str
    path: str
    buckets: int

    @classmethod
    def write(cls, df: DataFrame, spec: TableSpec, folder: str, buckets: int) -> BucketedTable:
        """Write ``df`` as a new version under ``folder``."""
        version = uuid.uuid4().hex
        table = cls(spec, f"{spec.name.lower()}_{version}", f"{folder}/{version}", buckets)
        writer = df.select(*spec.columns).write.bucketBy(buckets, *spec.keys).sortBy(*spec.keys)
        writer.option("path", table.path).saveAsTable(table.name)
        return table

    def attach(self, spark: SparkSession) -> DataFrame:
        """The table's rows; names it in the session's catalog first if need be."""
        if not spark.catalog.tableExists(self.name):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.spec.schema.fields)
            keys = ", ".join(f"`{k}`" for k in self.spec.keys)
            spark.sql(
                f"CREATE TABLE {self.name} ({columns}) USING parquet "
                f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {self.buckets} BUCKETS LOCATION '{self.path}'"
            )
        return spark.table(self.name)

    def merged(self, staged: DataFrame, mode: str = STRICT) -> DataFrame:
        """The table with a tagged batch applied; only the batch is shuffled."""
        target = self.attach(staged.sparkSession)
        dealt = staged.repartition(self.buckets, *self.spec.keys)
        return merge_upsert(target, dealt, self.spec.keys) if mode == UPSERT else merge_cdc(target, dealt, self.spec.keys, mode)

    def merge(self, staged: DataFrame, mode: str = STRICT) -> BucketedTable:
        """Apply a tagged batch and write the next version beside this one, which stays."""
        return BucketedTable.write(self.merged(staged, mode), self.spec, self.path.rsplit("/", 1)[0], self.buckets)
