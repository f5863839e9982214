"""A deduplicated table kept as a snapshot and the changes since.

Each micro-batch appends its own best rows under its batch id, so its work
grows with the batch and not with the table, and a replayed batch overwrites
only its own folder. Readers fold the newest snapshot with the later batches;
older batches are skipped by their folder name. The fold must not depend on
the order or repetition of rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hawkerlens.sources import store

COMPACT_EVERY = 20
_COVERS = "-upto"


@dataclass(frozen=True)
class ChangeLog:
    """The table at ``root``: rows of ``schema``, of which ``fold`` keeps one per key."""

    root: str
    schema: str
    fold: Callable[[DataFrame], DataFrame]

    def append(self, rows: DataFrame, batch_id: int, compact_every: int = COMPACT_EVERY) -> None:
        """Add a micro-batch; every ``compact_every`` batches (0: never) write a new snapshot."""
        store.append_batch(rows, f"{self.root}/changes", batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            self.write_snapshot(self.read(rows.sparkSession), batch_id)

    def write_snapshot(self, rows: DataFrame, upto: int) -> None:
        """Store the table as it stands after batch ``upto`` (-1: before the first)."""
        rows.write.mode("errorifexists").parquet(f"{store.new_version_path(f'{self.root}/snapshot')}{_COVERS}{int(upto)}")

    def read(self, spark: SparkSession) -> DataFrame:
        """The table with all batches so far."""
        snapshot = store.latest_version(spark, f"{self.root}/snapshot")
        if snapshot is None:
            return self.fold(store.read_batches(spark, f"{self.root}/changes", self.schema))
        covered = int(snapshot.rstrip("/").rsplit(_COVERS, 1)[1])
        later = store.read_batches(spark, f"{self.root}/changes", self.schema, after=covered)
        return self.fold(spark.read.parquet(snapshot).unionByName(later))
