"""A stored table that is kept current by steps, each rewriting only what it touches.

Rows are split into parts by a hash of their key.  A step reads the parts that its
changes fall into, resolves old and new rows together, and writes those parts anew;
all other parts stay as they are.  The step becomes valid with its last write, a
small list that names the folder of every part.  A step that is run again after a
stop replaces its own output, and readers of an earlier list are never disturbed.

Folders of earlier steps are kept, so any step can still be read; whoever owns the
table may remove those that no list in use names.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.session import persisted, read_if_written


# Rows that one task resolves and writes, and the parts of a small table.
ROWS_PER_PART = 500_000
FEWEST_PARTS = 32


class KeyedTable:
    """The table at ``path``, keyed by one column.

    ``parts`` counts when the table is created; by default it follows from the number
    of its first rows, so that a part fits one task.  ``resolve`` turns the old and new rows of some keys into the rows to keep,
    and must keep a row for every key it gets (mark deletions, don't drop them).
    """

    def __init__(self, spark: SparkSession, path: str, key: str, resolve: Callable[[DataFrame], DataFrame], parts: int | None = None):
        self.spark, self.path, self.key, self.resolve, self.parts = spark, path.rstrip("/"), key, resolve, parts

    def _folders(self, before: int | None = None) -> dict[int, str]:
        """Folder of every part after the last finished step (before a given one)."""
        lists = read_if_written(self.spark, f"{self.path}/lists")
        if lists is not None and before is not None:
            lists = lists.where(F.col("step") < before)
        last = lists.agg(F.max("step")).first()[0] if lists is not None else None
        if last is None:
            return {}
        rows = lists.where(F.col("step") == last).collect()
        self.parts = rows[0].parts
        return {r.part: r.folder for r in rows}

    def exists(self) -> bool:
        return bool(self._folders())

    def next_step(self) -> int:
        """The number after the last finished step."""
        lists = read_if_written(self.spark, f"{self.path}/lists")
        return 0 if lists is None else lists.agg(F.max("step")).first()[0] + 1

    def read(self) -> DataFrame:
        """The rows after the last finished step."""
        return self._read(list(self._folders().values()))

    def _read(self, folders: list[str]) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.path}/{f}" for f in folders])

    def update(self, changes: DataFrame, step: int) -> None:
        """Resolve changed rows into the table, as the step of this number (ascending)."""
        folders, target = self._folders(before=step), f"rows/step={step}"
        if not self.parts:
            self.parts = max(FEWEST_PARTS, -(-changes.count() // ROWS_PER_PART))
        part = F.pmod(F.xxhash64(self.key), F.lit(self.parts)).cast("int")

        def write(rows: DataFrame) -> None:
            resolved = self.resolve(rows).withColumn("part", part)
            resolved.repartitionById(self.parts, "part").write.mode("overwrite").partitionBy("part").parquet(f"{self.path}/{target}")

        if folders:
            with persisted(changes) as new:
                touched = [r.part for r in new.select(part.alias("part")).distinct().collect()]
                old = [folders[p] for p in touched if p in folders]
                write(self._read(old).unionByName(new) if old else new)
        else:
            write(changes)
        written = read_if_written(self.spark, f"{self.path}/{target}")
        for name in written.inputFiles() if written is not None else []:
            own = re.search(r"/part=(\d+)/[^/]*$", name)[1]
            folders[int(own)] = f"{target}/part={own}"
        rows = [(p, f, self.parts) for p, f in sorted(folders.items())]
        listed = self.spark.createDataFrame(rows, "part int, folder string, parts int").coalesce(1)
        listed.write.mode("overwrite").parquet(f"{self.path}/lists/step={step}")
