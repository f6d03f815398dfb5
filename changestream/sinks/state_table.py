"""A stored current-state table kept up to date by merging slices of a change log.

Layout: ``<path>/<first>-<last>/`` holds each key's newest change among the merges
numbered ``first`` to ``last``. A merge writes only its own slice (``5-5``), so its work
grows with the slice, not with the table. Every ``compact_every`` folders of about
the same width are folded into one (``0-15``), and as many of those into the next width, so the
oldest and largest part is seldom rewritten and few folders are read. The names alone say
which folders a wider one replaces. A folder counts once Spark has committed it
(``_SUCCESS``), so a half-written one is never read.

Keys whose newest change is a delete are kept as markers, so a later slice with
*older* changes of such a key cannot bring it back; readers see live keys only.
Because the newest change is chosen by the change ordering, not by arrival,
the table ends the same for any slicing, any slice order and repeated slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changestream.operators.state import latest_change_per_key
from changestream.sinks.files import delete_folder, list_children, path_exists
from changestream.spec import OP_DELETE, ORDER_COLUMNS

Merges = tuple[int, int]


class StateTable:
    """One writer at a time; readers may run beside it.

    Folders that a wider one replaced are deleted at the next fold, if this object wrote
    them. Those of an earlier run stay unread until their owner removes them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: T.StructType,
        order: Sequence[str] = ORDER_COLUMNS,
        compact_every: int = 16,
    ):
        if compact_every < 2:
            raise ValueError("compact_every must be at least 2")
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.schema = schema
        self.order = tuple(order)
        self.compact_every = compact_every
        self._written: set[Merges] = set()
        self._replaced: set[Merges] = set()

    def _folder(self, merges: Merges) -> str:
        return f"{self.path}/{merges[0]}-{merges[1]}"

    def _stored(self) -> list[Merges]:
        """Every folder, half-written and replaced ones included: by first merge, the widest first."""
        names = [name.split("-") for name in list_children(self.spark, self.path)]
        return sorted(((int(a), int(b)) for a, b in names), key=lambda m: (m[0], -m[1]))

    def _parts(self) -> list[Merges]:
        """The folders that make up the table."""
        parts: list[Merges] = []
        for merges in self._stored():
            covered = parts[-1][1] if parts else -1
            if merges[0] > covered and path_exists(self.spark, f"{self._folder(merges)}/_SUCCESS"):
                parts.append(merges)
        return parts

    def _newest(self, parts: list[Merges]) -> DataFrame:
        rows = self.spark.read.schema(self.schema).parquet(*map(self._folder, parts))
        return latest_change_per_key(rows, self.keys, self.order)

    def _write(self, rows: DataFrame, merges: Merges) -> None:
        """Write a folder. What a broken-off fold left in it are copies of the same rows, which do no harm."""
        new = not path_exists(self.spark, self._folder(merges))
        rows.write.mode("append").parquet(self._folder(merges))
        if new:
            self._written.add(merges)

    def merge(self, changes: DataFrame) -> None:
        """Merge change-log rows. Merging the same rows again, as a retry does, changes nothing."""
        number = max((last for _, last in self._stored()), default=-1) + 1
        newest = latest_change_per_key(changes.select(*self.schema.fieldNames()), self.keys, self.order)
        self._write(newest, (number, number))
        self._compact()

    def _compact(self) -> None:
        """Fold neighbouring folders of about one width until fewer than ``compact_every`` are left of each."""
        replaced: set[Merges] = set()
        while group := self._foldable():
            self._write(self._newest(group), (group[0][0], group[-1][1]))
            replaced |= set(group)
        if replaced:
            for merges in self._replaced:
                delete_folder(self.spark, self._folder(merges))
            self._replaced = replaced & self._written

    def _foldable(self) -> list[Merges]:
        parts, n = self._parts(), self.compact_every
        groups = (parts[at : at + n] for at in range(len(parts) - n + 1))
        return next((g for g in groups if len(set(map(self._folds, g))) == 1), [])

    def _folds(self, merges: Merges) -> int:
        """How often the folder was folded. A merge that broke off leaves a gap, so widths may be a little off."""
        width, folds = merges[1] - merges[0] + 1, 0
        while width >= self.compact_every:
            width, folds = width // self.compact_every, folds + 1
        return folds

    def read(self) -> DataFrame | None:
        """The live rows (None before the first merge). Without an ``op`` column, all keys are live."""
        parts = self._parts()
        if not parts:
            return None
        newest = self._newest(parts)
        return newest.filter(F.col("op") != F.lit(OP_DELETE)) if "op" in self.schema.fieldNames() else newest
