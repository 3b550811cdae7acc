"""Tables stored in cells, of which each run rewrites only those it touches.

A cell is a folder of rows that share a value, such as a sales month.  A run
writes the cells it touched under its own tag and then commits a list of where
every cell of the table now lies.  Readers follow the newest list, so a run
that stopped part-way is never seen, and repeating a run reads what stood
before it, not what it wrote itself.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.sources.tables import completed_children, overwrite_table, read_table, subfolders

CELL = "_cell"


class CellTable:
    """A table under ``root`` whose rows lie in the cell that ``cell`` gives, a text column without NULLs."""

    def __init__(self, spark: SparkSession, root: str, cell: Column):
        self.spark, self.root, self.cell = spark, root, cell
        self._lists: dict[str | None, dict[str, str]] = {None: {}}

    def last_tag(self, before: str | None = None) -> str | None:
        """The newest committed run, or the newest earlier than ``before``; tags sort by age."""
        tags = [name[2:] for name in completed_children(self.spark, f"{self.root}/_cells", "t=")]
        earlier = [tag for tag in tags if before is None or tag < before]
        return earlier[-1] if earlier else None

    def places(self, before: str | None = None) -> dict[str, str]:
        """Folder of each cell, one entry per cell however many rows it holds."""
        tag = self.last_tag(before)
        if tag not in self._lists:
            self._lists[tag] = {r.cell: r.place for r in read_table(self.spark, f"{self.root}/_cells/t={tag}").collect()}
        return self._lists[tag]

    def read(self, schema: StructType | str, cells: Iterable[str] | None = None, before: str | None = None) -> DataFrame:
        """The table's rows, or those of some cells, as of the newest run (earlier than ``before``)."""
        places = self.places(before)
        wanted = [places[c] for c in (places if cells is None else cells) if c in places]
        if not wanted:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/{place}" for place in sorted(wanted)])

    def replace(self, rows: DataFrame, cells: Iterable[str], tag: str, gather: bool = True) -> None:
        """Replace the rows of ``cells``, which must cover all ``rows``; other cells stay where they are.

        ``gather`` shuffles the rows so that small cells share a task and a large one is split over
        several.  Without it each task writes the rows it has, which suits many rows: they fill their
        files anyway.
        """
        places = {c: place for c, place in self.places(tag).items() if c not in set(cells)}
        placed = rows.withColumn(CELL, self.cell)
        overwrite_table(placed.hint("rebalance", CELL) if gather else placed, f"{self.root}/t={tag}", partition_by=[CELL])
        for folder in subfolders(self.spark, f"{self.root}/t={tag}", f"{CELL}="):
            places[folder[len(CELL) + 1:]] = f"t={tag}/{folder}"
        overwrite_table(self.spark.createDataFrame(list(places.items()), "cell string, place string").coalesce(1),
                        f"{self.root}/_cells/t={tag}")
        self._lists[tag] = places
