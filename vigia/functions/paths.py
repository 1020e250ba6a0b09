"""Facts encoded in landed file paths and station-file lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# INMET_<region>_<UF>_<station>_<NAME>_<start dd-mm-yyyy>_A_<end dd-mm-yyyy>.<ext>
# The region has one or two letters (N, NE, CO, SE, S).
STATION_FILE = (
    r"^INMET_([A-Z]{1,2})_([A-Z]{2})_([A-Z0-9]+)_(.+)_"
    r"([0-9]{2}-[0-9]{2}-[0-9]{4})_A_([0-9]{2}-[0-9]{2}-[0-9]{4})\.[A-Za-z]+$"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name(path: Column | str) -> Column:
    """Last path segment."""
    return F.substring_index(_col(path), "/", -1)


def folder_value(path: Column | str, key: str) -> Column:
    """Value of a hive-style ``key=value`` folder, NULL when absent."""
    v = _folder_text(path, key)
    return F.when(v != "", v)


def _folder_text(path: Column | str, key: str) -> Column:
    # With a slash in front, the first folder needs no alternative, which would slow the search.
    return F.regexp_extract(F.concat(F.lit("/"), _col(path)), rf"/{key}=([^/]*)/", 1)


def folder_year(path: Column | str) -> Column:
    """Year of a ``year=Y`` folder as int."""
    return _folder_text(path, "year").try_cast("int")  # no text is no number


def file_number(path: Column | str) -> Column:
    """The number naming a file such as ``.../<geocode>.csv``, as bigint."""
    return F.regexp_extract(file_name(path), r"^([0-9]+)\.", 1).try_cast("bigint")


def station_part(name: Column | str, part: str) -> Column:
    """One segment of a station file name; NULL when the name does not parse.

    part: 'region', 'uf', 'station', 'name', 'start', 'end'.
    """
    idx = {"region": 1, "uf": 2, "station": 3, "name": 4, "start": 5, "end": 6}[part]
    n = _col(name)
    return F.when(n.rlike(STATION_FILE), F.regexp_extract(n, STATION_FILE, idx))


def station_start_date(name: Column | str) -> Column:
    return F.try_to_date(station_part(name, "start"), "dd-MM-yyyy")


def plain_year_folder(path: Column | str) -> Column:
    """Year of a bare ``<year>/`` folder right above the file."""
    v = F.regexp_extract(_col(path), r"(?:^|/)([0-9]{4})/[^/]*$", 1)
    return F.when(v != "", v.cast("int"))


def reading_date(s: Column | str) -> Column:
    """Date written YYYY/MM/DD or YYYY-MM-DD; anything else is NULL."""
    s = _col(s)
    return (
        F.when(s.rlike(r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$"), F.try_to_date(s, "yyyy/MM/dd"))
        .when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(s, "yyyy-MM-dd"))
    )


def reading_hour(s: Column | str) -> Column:
    """'1300 UTC' or '13:00' as the integer 1300; anything else is NULL."""
    s = _col(s)
    return (
        F.when(s.rlike(r"^[0-9]{4} UTC$"), F.substring(s, 1, 4).cast("int"))
        .when(s.rlike(r"^[0-9]{2}:[0-9]{2}$"), F.concat(F.substring(s, 1, 2), F.substring(s, 4, 2)).cast("int"))
    )
