"""A job's versioned output folder, whose tables are published in one atomic commit.

Overwriting a Parquet folder is not atomic: a failure leaves it empty or partially written. Jobs
therefore only write new folders, then commit a small versioned JSON manifest listing each table's
folders. Readers use the latest version. Nothing is ever deleted; ``unused_folders`` lists what a
retention job can remove. An output supports only one writer at a time.
"""

import json
from collections.abc import Container, Iterable, Iterator, Mapping, Sequence
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from freightloom.sources.csv_files import read_csv, write_csv
from freightloom.sources.folders import Folder
from freightloom.sources.parallel import run_in_parallel

# Identifies a row's partition during a write; not stored in the data files.
PARTITION_COLUMN = "part"


class Output:
    """The latest published tables in an output folder, plus this instance's uncommitted writes.

    ``notes`` holds job progress metadata as JSON values and is published with the tables.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, path)
        self.version = self._latest_version()
        manifest = {"tables": {}, "notes": {}}
        if self.version:
            manifest = json.loads(self._folder.read_text(_manifest_path(self.version)))
        self._published = manifest
        self._tables = dict(manifest["tables"])
        self.notes = dict(manifest["notes"])

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self._tables))

    def is_csv(self, name: str) -> bool:
        """Return whether a table is stored as CSV rather than Parquet."""
        return self._tables[name]["format"] == "csv"

    def folders(self, name: str) -> dict[str, str]:
        """Return the path of each partition of a table, in insertion order."""
        return {
            partition: self._folder / path
            for partition, path in self._tables[name]["parts"].items()
        }

    def read(self, name: str, parts: Container[str] | None = None) -> DataFrame:
        """Read a table, or only the given partitions without listing files in the others."""
        schema = StructType.fromJson(self._tables[name]["schema"])
        folders = self.folders(name)
        paths = [
            folders[partition]
            for partition in folders
            if parts is None or partition in parts
        ]
        if self.is_csv(name):
            return read_csv(self.spark, schema, *paths)
        return self.spark.read.schema(schema).parquet(*paths)

    def replace(self, name: str, rows: DataFrame, file_format: str = "parquet") -> None:
        """Overwrite a table with the given rows, in ``parquet`` or ``csv`` format."""
        path = _new_data_path(name)
        if file_format == "csv":
            write_csv(rows, self._folder / path)
        else:
            rows.write.parquet(self._folder / path)
        self._record(name, rows, {path: path}, file_format)

    def replace_all(
        self, tables: Mapping[str, DataFrame], file_format: str = "parquet"
    ) -> None:
        """Overwrite several tables in parallel."""
        writes = (
            partial(self.replace, name, rows, file_format)
            for name, rows in tables.items()
        )
        run_in_parallel(self.spark, *writes)

    def append(
        self, name: str, rows: DataFrame, instead_of: Iterable[str] = ()
    ) -> DataFrame:
        """Append the rows as a partition, replacing any in ``instead_of``, and read them back."""
        path = _new_data_path(name)
        rows.write.parquet(self._folder / path)
        self._record(name, rows, {**self._parts(name, without=instead_of), path: path})
        return self.read(name, [path])

    def append_split(
        self,
        rows: DataFrame,
        target_table: Column,
        columns: Mapping[str, Sequence[str]],
    ) -> dict[str, DataFrame]:
        """Append each row to exactly one target table, with that table's columns, in one pass."""
        all_cols = dict.fromkeys(
            column for table_cols in columns.values() for column in table_cols
        )
        routed_df = rows.select(*all_cols, target_table.alias(PARTITION_COLUMN))
        written_paths = self._write_parts("-".join(columns), routed_df)
        appended_dfs = {}
        for name, table_cols in columns.items():
            new_partitions = (
                {written_paths[name]: written_paths[name]}
                if name in written_paths
                else {}
            )
            self._record(
                name, rows.select(*table_cols), {**self._parts(name), **new_partitions}
            )
            appended_dfs[name] = self.read(name, new_partitions)
        return appended_dfs

    def replace_parts(
        self,
        name: str,
        rows: DataFrame,
        partition_expr: Column,
        emptied: Iterable[str] = (),
    ) -> None:
        """Overwrite partitions present in ``rows``, drop others in ``emptied``, keep the rest."""
        written_paths = self._write_parts(
            name, rows.withColumn(PARTITION_COLUMN, partition_expr)
        )
        self._record(
            name,
            rows.drop(PARTITION_COLUMN),
            {**self._parts(name, without=emptied), **written_paths},
        )

    def forget(self, *names: str) -> None:
        """Drop these tables, if present, from the next version without deleting their files."""
        for name in names:
            self._tables.pop(name, None)

    def publish(self) -> None:
        """Commit all pending writes atomically. Fails if another writer has committed first."""
        self._commit({"tables": dict(self._tables), "notes": dict(self.notes)})

    def save_draft(self, run_id: str) -> None:
        """Checkpoint pending writes for a restart without making them visible to readers."""
        self._commit({**self._published, "draft": {run_id: dict(self._tables)}})

    def resume_draft(self, run_id: str) -> bool:
        """Restore the draft saved by this run, and return whether one was found."""
        draft = self._published.get("draft", {})
        self._tables = dict(draft.get(run_id, self._tables))
        return run_id in draft

    def unused_folders(self) -> list[str]:
        """Return the folders referenced only by earlier versions or abandoned runs."""
        referenced_folders = {
            path.split("/")[1]
            for tables in (self._tables, *self._published.get("draft", {}).values())
            for table in tables.values()
            for path in table["parts"].values()
        }
        data_folders = self._folder.names("data") if self._folder.has("data") else []
        return [
            self._folder / f"data/{name}"
            for name in data_folders
            if name not in referenced_folders
        ]

    def _commit(self, manifest: dict) -> None:
        self._folder.create_text(_manifest_path(self.version + 1), json.dumps(manifest))
        self.version, self._published = self.version + 1, manifest

    def _parts(self, name: str, without: Iterable[str] = ()) -> dict[str, str]:
        partitions = self._tables[name]["parts"] if name in self else {}
        excluded = set(without)
        return {
            partition: path
            for partition, path in partitions.items()
            if partition not in excluded
        }

    def _record(
        self,
        name: str,
        rows: DataFrame,
        parts: dict[str, str],
        file_format: str = "parquet",
    ) -> None:
        schema = rows.schema.jsonValue()
        self._tables[name] = {"format": file_format, "schema": schema, "parts": parts}

    def _write_parts(self, name: str, rows: DataFrame) -> dict[str, str]:
        path = _new_data_path(name)
        rows.write.partitionBy(PARTITION_COLUMN).parquet(
            self._folder / path, compression="zstd"
        )
        return {
            entry.removeprefix(f"{PARTITION_COLUMN}="): f"{path}/{entry}"
            for entry in self._folder.names(path)
            if entry.startswith(f"{PARTITION_COLUMN}=")
        }

    def _latest_version(self) -> int:
        """Find the latest version by exponential search.

        Version numbers are contiguous, so there is no need to list all manifests.
        """
        version, step = 0, 1
        while step:
            if self._folder.has(_manifest_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


def _manifest_path(version: int) -> str:
    return f"versions/{version:010d}.json"


def _new_data_path(name: str) -> str:
    return f"data/{name}-{uuid4().hex}"
