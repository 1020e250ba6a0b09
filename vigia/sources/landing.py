"""The append-only case landing and its current state.

Weekly case files are landed again and again: the current year is fetched
often and late reports raise recent counts, so one file path has many
versions. A newer version replaces the older one as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigia.functions.paths import file_number, folder_value, folder_year

VERSION_KEY = ["file_path", "file_modified"]


def latest_versions(reports: DataFrame) -> DataFrame:
    """(file_path, file_modified) of the newest version of every file.

    A grouped max runs as a partial aggregate on each task before the
    shuffle, so a file with hundreds of versions costs one row per task.
    """
    return reports.groupBy("file_path").agg(F.max("file_modified").alias("file_modified"))


def current_case_lines(reports: DataFrame) -> DataFrame:
    """Current landed case lines: one row per (file_path, line_no) of the newest
    version of each file, columns unchanged.

    Older versions contribute nothing, not even lines the newer one lacks.
    A version landed twice yields each of its lines once: lines equal in
    (file_path, file_modified, line_no) are whole copies, so one row is kept
    per line key. De-duplicating on the key rather than on every column
    lets the optimizer drop columns no caller reads all the way down to the
    Parquet scan. The semi join keys on the version, not the file, so a
    heavily refreshed file spreads over many tasks instead of landing in one.
    """
    current = reports.join(latest_versions(reports), VERSION_KEY, "left_semi")
    return current.dropDuplicates([*VERSION_KEY, "line_no"])


def dengue_lines(current: DataFrame) -> DataFrame:
    """Lines of dengue files only, with the year and the geocode that their path
    names as ``_year`` and ``_file_geocode``.

    All of it comes from ``file_path``, by which versions are merged, so filters
    on disease and year apply before the merge, in each scan of the landing.
    """
    dengue = current.filter(folder_value("file_path", "disease") == "dengue")
    return dengue.withColumns({"_year": folder_year("file_path"), "_file_geocode": file_number("file_path")})
