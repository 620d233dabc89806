"""Idempotent micro-batch upserts into tables backed by plain Parquet folders."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import LongType, StructField, StructType

from loadcube import filesystem
from loadcube.operators.frames import keep_max_by
from loadcube.sources.writers import write_parquet

_BATCH_FOLDER_PATTERN = re.compile(
    r"(?P<batch>[0-9]{12})-since-(?P<first>[0-9]{12})-[0-9a-f]+"
)


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per key, chosen by highest `precedence`, then latest batch.

    If `totals` is set, each batch adds to those columns instead of replacing rows.

    Each batch writes only its own rows to a new folder, so write cost scales with batch size. Once
    there are `merge_every` folders, the write also compacts the most recent ones, back to the
    oldest folder that is no larger than all newer folders combined. Each row is therefore rewritten
    a logarithmic number of times. Folders are visible only once committed, so each batch is applied
    exactly once.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    precedence: Sequence[str] = ()
    totals: Sequence[str] = ()
    merge_every: int = 16

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch unless it has already been committed."""
        folders = self._current_folders()
        if batch_id <= max(folders, default=-1):
            # Spark commits streaming state only if the replayed batch is recomputed.
            df.write.format("noop").mode("append").save()
            return
        df = df.withColumn("_batch", lit(batch_id).cast("long"))
        ids_to_compact = (
            self._worth_merging(folders) if len(folders) >= self.merge_every else []
        )
        if ids_to_compact:
            existing_df = self.spark.read.parquet(
                *[folders[stored_id] for stored_id in ids_to_compact]
            )
            df = self._merge(existing_df.unionByName(df))
        first_batch_id = max(folders.keys() - ids_to_compact, default=-1) + 1
        write_parquet(
            df, f"{self.path}/{batch_id:012d}-since-{first_batch_id:012d}-{uuid4().hex}"
        )

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the current snapshot. Before the first batch, it is empty and requires `schema`."""
        folders = self._current_folders().values()
        if schema is None and not folders:
            raise FileNotFoundError(f"no batch has been written to {self.path}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(
                StructType([*schema, StructField("_batch", LongType())])
            )
        return self._merge(reader.parquet(*folders)).drop("_batch")

    def keys_changed_by(self, batch_id: int) -> DataFrame:
        """Return the keys upserted by `batch_id`, which must be the latest batch."""
        written_df = self.spark.read.parquet(self._current_folders()[batch_id])
        return written_df.filter(col("_batch") == batch_id).select(*self.keys)

    def _merge(self, df: DataFrame) -> DataFrame:
        if self.totals:
            sums = [F.sum(name).alias(name) for name in self.totals]
            return df.groupBy(*self.keys).agg(*sums, F.max("_batch").alias("_batch"))
        return keep_max_by(df, self.keys, [*self.precedence, "_batch"])

    def _worth_merging(self, folders: dict[int, str]) -> list[int]:
        sizes = [
            filesystem.total_bytes(self.spark, folder) for folder in folders.values()
        ]
        cutoffs = [
            index + 1 for index, size in enumerate(sizes) if size <= sum(sizes[:index])
        ]
        return list(folders)[: max(cutoffs, default=0)]

    def _current_folders(self) -> dict[int, str]:
        """Return committed folders not superseded by compaction, by batch ID, newest first."""
        folders, min_covered_id = {}, math.inf
        for name in reversed(filesystem.list_names(self.spark, self.path)):
            match = _BATCH_FOLDER_PATTERN.fullmatch(name)
            folder = f"{self.path}/{name}"
            is_current = match and int(match["batch"]) < min_covered_id
            if is_current and filesystem.has_success_marker(self.spark, folder):
                folders[int(match["batch"])], min_covered_id = folder, int(
                    match["first"]
                )
        return folders


class AppendTable(UpsertTable):
    """An append-only table that retains duplicates. Compaction only combines its folders."""

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch unless it has already been committed. Batch IDs must have no gaps."""
        if batch_id > max(self._current_folders(), default=-1) + 1:
            raise FileNotFoundError(
                f"{self.path} lacks batch {batch_id - 1}; start a new store"
            )
        super().upsert(df, batch_id)

    def split_at(self, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Split the table into rows from previous batches and rows from the latest, `batch_id`."""
        df = self.spark.read.parquet(*self._current_folders().values())
        batch_col = col("_batch")
        return df.filter(batch_col < batch_id).drop("_batch"), self.keys_changed_by(
            batch_id
        )

    def _merge(self, df: DataFrame) -> DataFrame:
        return df
