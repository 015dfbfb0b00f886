"""Storage for job outputs."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.sources import files
from tidemark.sources.csv_files import read_csv, reload_csv, write_csv
from tidemark.sources.schemas import InputError
from tidemark.workspace import new_run_folder

log = logging.getLogger(__name__)


class Outputs:
    """A directory of named outputs, by default a temporary one deleted on application exit.

    Saving overwrites only the named output and logs its row count and column types. The saved
    data is read back and returned, so downstream steps do not recompute it. Outputs are tracked
    by marker files in ``_results``, and untracked files are never overwritten.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.folder = output_dir or new_run_folder(spark)

    def path(self, name: str) -> str:
        return files.join_path(self.folder, name)

    def save_csv(
        self, df: DataFrame, name: str, compression: str | None = None
    ) -> DataFrame:
        self._save(
            df,
            f"{name}.csv",
            partial(write_csv, mode="overwrite", compression=compression),
        )
        return self.load_csv(name, df.schema)

    def load_csv(self, name: str, schema: StructType | str) -> DataFrame:
        return reload_csv(self.spark, self.path(f"{name}.csv"), schema)

    def read_csv(self, name: str, schema: str) -> DataFrame:
        """Read the columns in ``schema`` from a saved CSV, matching them by header name."""
        return read_csv(self.spark, self.path(f"{name}.csv"), schema)

    def save_parquet(self, df: DataFrame, name: str) -> DataFrame:
        self._save(
            df,
            f"{name}.parquet",
            lambda data, path: data.write.parquet(path, "overwrite"),
        )
        return self.load_parquet(name, df.schema)

    def load_parquet(self, name: str, schema: StructType | None = None) -> DataFrame:
        return self.spark.read.load(self.path(f"{name}.parquet"), "parquet", schema)

    def _save(
        self, df: DataFrame, name: str, write: Callable[[DataFrame, str], None]
    ) -> None:
        self._refuse_foreign_files(df, name)
        # Write the marker first, so partial output from an interrupted run can be overwritten.
        files.write_text(self.spark, self._listing(name), "")
        observation = Observation()
        write(df.observe(observation, F.count("*").alias("rows")), self.path(name))
        column_types = ", ".join(f"{column} {dtype}" for column, dtype in df.dtypes)
        log.info(
            "Wrote %d rows to %s (%s)",
            observation.get["rows"],
            self.path(name),
            column_types,
        )

    def _listing(self, name: str) -> str:
        return self.path(f"_results/{name}.saved")

    def _refuse_foreign_files(self, df: DataFrame, name: str) -> None:
        """Raise ``InputError`` if the target holds untracked files or is an input of ``df``."""
        existing = files.list_names(self.spark, self.path(name))
        is_tracked = files.exists(self.spark, self._listing(name))
        if not all(
            is_tracked and file.startswith(("part-", "_", ".")) for file in existing
        ):
            raise InputError(f"{self.path(name)} holds files that no job wrote")
        if existing and {file.rsplit("/", 1)[-1] for file in df.inputFiles()} & set(
            existing
        ):
            raise InputError(f"{self.path(name)} is both an input and the output")
