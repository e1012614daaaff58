"""Tables that last from one run of a job to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.session import folder_names
from shelfwise.sources.tables import read_table


class Store:
    """A folder of tables kept in versions, started from the stored tables under ``root``.

    A write makes a new version and leaves the one being read alone, so a job can
    replace a table by a result computed from it. A version counts once its write has
    finished; what a broken run left behind is never read.
    """

    def __init__(self, spark: SparkSession, path: str, root: str):
        self.spark, self.path, self.root = spark, path.rstrip("/"), root

    def _versions(self, name: str) -> list[int]:
        return sorted(int(v.split("=")[1]) for v in folder_names(self.spark, f"{self.path}/{name}") if v.startswith("version="))

    def read(self, name: str) -> DataFrame:
        """The last finished version of a table, or the table the store started from."""
        for version in reversed(self._versions(name)):
            folder = f"{self.path}/{name}/version={version}"
            if "_SUCCESS" in folder_names(self.spark, folder):
                return self.spark.read.parquet(folder)
        return read_table(self.spark, self.root, name)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Make ``df`` the table's next version and return the rows as written."""
        folder = f"{self.path}/{name}/version={max(self._versions(name), default=0) + 1}"
        df.write.parquet(folder)
        return self.spark.read.schema(df.schema).parquet(folder)
