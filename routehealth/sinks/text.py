"""Writers for pipe-delimited text files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from routehealth.folders import HadoopFolder
from routehealth.functions.text import (
    replace_with_spaces,
    escape_line_breaks,
    join_pipe_fields,
)
from routehealth.sinks.versions import VersionStore, save_idempotent

# Maps column names to the header names used in hop logs and node files, where they differ.
HEADER_NAMES = {"ip": "ip_address"}

# The low bits of monotonically_increasing_id, which hold the row index within a partition.
_ROW_INDEX_MASK = 2**33 - 1


def write_delimited(
    df: DataFrame,
    location: str,
    columns: Sequence[str],
    header: bool = False,
    replace: bool = True,
) -> str:
    """Write unquoted pipe-delimited text, one file per partition, and return the output folder.

    Row order is preserved, and with ``header`` every file starts with the column names. Line
    breaks within values are replaced with spaces to keep each row on one line. The files become
    the current version at ``location`` once committed. Raises ``FileExistsError`` if a version
    already exists and ``replace`` is false.
    """
    version_store = VersionStore(df.sparkSession, location)
    if not replace and version_store.current():
        raise FileExistsError(location)
    return version_store.add(_build_text_writer(df, columns, header))


def deliver_delimited(
    df: DataFrame, folder: str, columns: Sequence[str], label: str
) -> str:
    """Write pipe-delimited text files to a landing folder, once per ``label``.

    Pipes and line breaks within values are replaced with spaces. Files are staged and then moved
    into place, so consumers never see a partial file, and existing files are never overwritten.
    Returns a glob pattern that matches this label's files.
    """
    target_folder, staging_folder = (
        HadoopFolder(df.sparkSession, path) for path in (folder, f"{folder}/_staged")
    )
    sanitized_df = df.select(
        *[
            replace_with_spaces(F.col(name).cast("string"), "|").alias(name)
            for name in columns
        ]
    )
    attempt_name, _ = save_idempotent(
        _build_text_writer(sanitized_df, columns, header=False), staging_folder, label
    )
    attempt_folder = HadoopFolder(df.sparkSession, staging_folder.child(attempt_name))
    for name in attempt_folder.names():
        if name.startswith("part-"):
            attempt_folder.move(name, target_folder.child(f"{label}-{name}"))
    return target_folder.child(f"{label}-part-*")


def pack_lines(lines_df: DataFrame) -> DataFrame:
    """Serialize numbered lines into one text column of ``file_id|line_no|line_text``."""
    return lines_df.select(
        join_pipe_fields("file_id", "line_no", escape_line_breaks("line_text")).alias(
            "value"
        )
    )


def write_packed_lines(lines_df: DataFrame, location: str) -> str:
    """Write the lines of many small logs to a few packed files."""
    return write_delimited(pack_lines(lines_df), location, ["value"])


def _build_text_writer(
    df: DataFrame, columns: Sequence[str], header: bool
) -> DataFrameWriter:
    line = replace_with_spaces(join_pipe_fields(*columns), "\r\n")
    if header:
        # The CSV writer has a header option, but its quoting cannot be disabled.
        header_line = "|".join(HEADER_NAMES.get(name, name) for name in columns)
        is_first_row = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK) == 0
        line = F.concat_ws("\n", F.when(is_first_row, header_line), line)
    return df.select(line).write.format("text").option("maxRecordsPerFile", 0)
