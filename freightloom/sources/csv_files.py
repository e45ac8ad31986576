"""Read and write CSV exports in a dialect that round-trips losslessly.

Files have a header and no index column, dates are ``yyyy-MM-dd``, booleans are ``1`` or ``0``, null
is an empty field and an empty string is ``""``. External files are read by ``csv_lines``.
"""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from freightloom.sources.folders import Folder

# Strings may contain newlines, so files are not splittable; this keeps them near 128 MB.
ROWS_PER_FILE = 1_000_000

_DIALECT = {"header": True, "escape": '"', "lineSep": "\n"}
_PRESERVE_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# The reader only distinguishes "" from an empty field when nullValue is a distinct sentinel.
_NULL_SENTINEL = "\uffffnull"

_EXPORT_MARKER = "_FREIGHTLOOM_EXPORT"


def write_csv(rows: DataFrame, path: str, mode: str = "error") -> None:
    """Write the rows as CSV to a new folder, or to an existing one in ``append`` mode."""
    boolean_casts = {
        name: col(name).cast("int") for name in _get_boolean_columns(rows.schema)
    }
    writer = rows.withColumns(boolean_casts).write.option(
        "maxRecordsPerFile", ROWS_PER_FILE
    )
    writer.options(**_DIALECT, **_PRESERVE_WHITESPACE_OPTIONS).csv(path, mode=mode)


def publish_csv_at(
    rows: DataFrame,
    export_dir: str,
    *,
    lasting: DataFrame | None = None,
    kept: Sequence[str] = (),
) -> list[str]:
    """Replace the CSV export in ``export_dir``, for tools that require a fixed path.

    Files are staged in ``<export_dir>.versions`` and moved into place when complete. The previous
    export is archived there, so readers see either one complete export or, briefly, none.
    Raises ``FileExistsError`` if the folder is non-empty and is not a previous export.

    ``lasting`` holds additional rows that are written to separate files, whose names are returned.
    Pass those names as ``kept`` to the next export to reuse the files without rewriting them.
    """
    parent, slash, name = export_dir.rstrip("/").rpartition("/")
    folder = Folder(rows.sparkSession, parent + slash or ".")
    versions_dir = f"{name}.versions"
    target_exists = folder.has(name)
    if (
        target_exists
        and folder.names(name)
        and not folder.has(f"{name}/{_EXPORT_MARKER}")
    ):
        raise FileExistsError(
            f"{export_dir} holds files that are not an earlier export."
        )
    if not all(folder.has(f"{name}/{file}") for file in kept):
        raise FileNotFoundError(
            f"{export_dir} no longer holds the files that were to be kept."
        )
    staging_dir, archive_dir = (f"{versions_dir}/{uuid4().hex}" for _ in range(2))
    reusable_files = []
    if lasting is not None:
        write_csv(lasting, folder / staging_dir)
        reusable_files = [
            file for file in folder.names(staging_dir) if file.endswith(".csv")
        ]
    write_csv(rows, folder / staging_dir, mode="append")
    folder.create_text(f"{staging_dir}/{_EXPORT_MARKER}", "")
    if target_exists:
        folder.move(name, archive_dir)
    for file in kept:
        folder.move(f"{archive_dir}/{file}", f"{staging_dir}/{file}")
    folder.move(staging_dir, name)
    return reusable_files


def read_csv(spark: SparkSession, schema: StructType, *paths: str) -> DataFrame:
    """Read exported CSV with an explicit schema, failing on a header mismatch or malformed row."""
    boolean_cols = _get_boolean_columns(schema)
    file_schema = StructType(
        [
            StructField(f.name, IntegerType() if f.name in boolean_cols else f.dataType)
            for f in schema
        ]
    )
    reader = spark.read.schema(file_schema).options(
        **_DIALECT,
        multiLine=True,
        nullValue=_NULL_SENTINEL,
        enforceSchema=False,
        mode="FAILFAST",
    )
    return reader.csv(list(paths)).withColumns(
        {name: col(name) == 1 for name in boolean_cols}
    )


def _get_boolean_columns(schema: StructType) -> list[str]:
    return [field.name for field in schema if isinstance(field.dataType, BooleanType)]
