"""Versioned tables that are published together.

Every table is written to a fresh folder that nothing reads yet.  Publishing appends one row to a
small table of publications; it names the folder of each table, and readers take the
latest.  A run that stops before that leaves the old tables as they were, and no folder is
ever written twice.  One job at a time may publish.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PUBLISHED = "number long, run string, tables map<string,string>"
FINISHED = "run string, name string, path string"


class Store:
    """Tables kept under one root folder, on any storage that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _rows(self, name: str, schema: str) -> DataFrame:
        """A small table of the store itself; empty before its first row."""
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def _append(self, name: str, row: tuple, schema: str) -> None:
        self.spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(f"{self.root}/{name}")

    def write(self, name: str, df: DataFrame) -> str:
        """Write ``df`` as a new version of table ``name`` and return its folder (not yet published)."""
        path = f"{self.root}/tables/{name}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return path

    def step(self, run: str, name: str, build: Callable[[], DataFrame]) -> str:
        """The folder of table ``name`` in a named run; built only if no earlier, stopped attempt finished it."""
        done = self._rows("_finished", FINISHED).where((F.col("run") == run) & (F.col("name") == name)).first()
        if done:
            return done["path"]
        path = self.write(name, build())
        self._append("_finished", (run, name, path), FINISHED)
        return path

    def current(self) -> dict:
        """The latest publication: ``{"number": n, "tables": {name: folder}}``; without tables before the first."""
        latest = self._rows("_published", PUBLISHED).orderBy(F.desc("number")).first()
        return {"number": latest["number"], "tables": latest["tables"]} if latest else {"number": 0, "tables": {}}

    def is_published(self, run: str) -> bool:
        return not self._rows("_published", PUBLISHED).where(F.col("run") == run).isEmpty()

    def publish(self, tables: dict[str, str], run: str | None = None) -> int:
        """Make the given tables current together; others keep their folders."""
        before = self.current()
        number = before["number"] + 1
        self._append("_published", (number, run, before["tables"] | tables), PUBLISHED)
        return number

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """The published version of ``name``."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.current()["tables"][name])
