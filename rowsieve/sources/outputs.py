"""Output directory for a job's tables, models, quarantined rows and reports."""

import json
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from rowsieve.errors import ConfigurationError
from rowsieve.plans.storage import unique_shared_path
from rowsieve.sources.filesystem import Location
from rowsieve.sources.versioned import AppendTable, KeyedTable, VersionedFolder

logger = logging.getLogger("rowsieve")


class Outputs:
    """Named, versioned outputs under ``root``, or under a new directory in the session's shared storage."""

    def __init__(self, spark: SparkSession, root: str | None):
        self.spark = spark
        self.root = root.rstrip("/") if root else unique_shared_path(spark, "output")
        # Log auto-generated paths at WARNING so that users can find their tables at the default log level.
        self._log_level = logging.INFO if root else logging.WARNING

    def folder(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.root}/{name}")

    def append_table(self, name: str, schema: str) -> AppendTable:
        return AppendTable(self.spark, f"{self.root}/{name}", schema)

    def keyed_table(
        self, name: str, keys: Sequence[str], schema: str | None = None
    ) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.root}/{name}", keys, schema)

    def write_table(
        self, name: str, df: DataFrame, compression: str | None = None
    ) -> DataFrame:
        """Publish ``df`` as the latest version of the named Parquet table and return it read back from storage."""
        with self.folder(name).publish() as path:
            df.write.parquet(path, compression=compression)
        logger.log(self._log_level, "wrote %s to %s", name, path)
        return self.spark.read.schema(df.schema).parquet(path)

    def read_table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.folder(name).latest().path)

    def stage(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Return an intermediate table of a resumable job, building and writing it unless a previous run did.

        Intermediate tables stay on disk and can be several times larger than the input, so they use zstd compression.
        """
        return (
            self.read_table(name)
            if self.folder(name).versions()
            else self.write_table(name, build_fn(), "zstd")
        )

    def write_json(self, name: str, content: Any, version: int | None = None) -> None:
        """Publish a small JSON document, such as a fitted model."""
        with self.folder(name).publish(version) as path:
            Location(self.spark, f"{path}/{name}.json").write_text(
                json.dumps(content, indent=1, default=str)
            )

    def read_json(self, name: str) -> Any:
        return json.loads(
            Location(
                self.spark, f"{self.folder(name).latest().path}/{name}.json"
            ).read_text()
        )

    def saved(self, name: str, compute_fn: Callable[[], Any]) -> Any:
        """Load a JSON document from storage, first creating it with ``compute_fn`` if it does not exist."""
        if not self.folder(name).versions():
            self.write_json(name, compute_fn())
        return self.read_json(name)

    def pin(self, **settings: Any) -> None:
        """Persist the settings that stored results depend on, and raise if they differ from a previous run's."""
        stored_settings = self.saved("settings", lambda: settings)
        if stored_settings != settings:
            raise ConfigurationError(
                f"{self.root} holds results for {stored_settings}, not {settings}; use a new output"
            )

    def report(self, **summary: Any) -> None:
        """Log a run summary and save it as the ``report`` JSON document."""
        for name, value in summary.items():
            logger.info("%s: %s", name, value)
        self.write_json("report", summary)
