"""Raw file headers to snake_case column names, in three styles.

- ``punct``: trimmed, spaces and every character outside [0-9a-zA-Z_] to '_',
  lower-cased.
- ``accents``: trimmed and lower-cased; spaces and '/' to '_'; parentheses,
  dots, commas and 'º' removed; the accented letters ç ã á é í ó ú replaced
  by their base letter (others kept).
- ``ascii``: compatibility decomposition (NFKD) with non-ASCII dropped;
  spaces, dots, '/' and '-' to '_'; parentheses and commas removed;
  lower-cased, trimmed, runs of '_' collapsed to one.

The same rules exist as Column expressions (for tables of header text) and
as plain Python (for renaming a DataFrame's columns).
"""

from __future__ import annotations

import re
import unicodedata
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STYLES = ("punct", "accents", "ascii")

# Letters the 'accents' style replaces, and what it removes.
ACCENT_FROM, ACCENT_TO = "çãáéíóú", "caaeiou"
ACCENT_DROP = "().,º"


def _nfkd_tables() -> tuple[str, str, dict[str, str]]:
    """Characters whose NFKD form, without non-ASCII parts, is one ASCII
    character (a translate table) or several (explicit replacements)."""
    src, dst, multi = [], [], {}
    for cp in chain(range(0x00A0, 0x0250), range(0x1E00, 0x1F00), range(0x2070, 0x20A0)):
        ch = chr(cp)
        ascii_form = unicodedata.normalize("NFKD", ch).encode("ascii", "ignore").decode("ascii")
        if len(ascii_form) == 1:
            src.append(ch)
            dst.append(ascii_form)
        elif len(ascii_form) > 1:
            multi[ch] = ascii_form
    return "".join(src), "".join(dst), multi


_NFKD_SRC, _NFKD_DST, _NFKD_MULTI = _nfkd_tables()


def strip(c: Column) -> Column:
    """Without white space of any kind around it; ``trim`` removes spaces only."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def normalize_header(c: Column | str, style: str) -> Column:
    """Column expression for one header style."""
    x = F.col(c) if isinstance(c, str) else c
    if style == "punct":
        return F.lower(F.regexp_replace(strip(x), r"[^0-9a-zA-Z_]", "_"))
    if style == "accents":
        s = F.lower(strip(x))
        s = F.translate(s, " /", "__")
        return F.translate(s, ACCENT_FROM + ACCENT_DROP, ACCENT_TO)
    if style == "ascii":
        s = x
        for ch, rep in _NFKD_MULTI.items():
            s = F.replace(s, F.lit(ch), F.lit(rep))
        s = F.regexp_replace(F.translate(s, _NFKD_SRC, _NFKD_DST), r"[^\x00-\x7F]", "")
        s = F.translate(s, " ./-(),", "____")
        s = strip(F.lower(s))
        return F.regexp_replace(s, "_{2,}", "_")
    raise ValueError(f"unknown style {style!r}")


def normalize_name(name: str, style: str) -> str:
    """Plain-Python form of ``normalize_header``."""
    if style == "punct":
        return re.sub(r"[^0-9a-zA-Z_]", "_", name.strip()).lower()
    if style == "accents":
        s = name.strip().lower().replace(" ", "_").replace("/", "_")
        return s.translate(str.maketrans(ACCENT_FROM, ACCENT_TO, ACCENT_DROP))
    if style == "ascii":
        s = unicodedata.normalize("NFKD", name).encode("ascii", "ignore").decode("ascii")
        s = s.translate(str.maketrans(" ./-", "____", "(),")).lower().strip()
        return re.sub("_{2,}", "_", s)
    raise ValueError(f"unknown style {style!r}")


class NameCollision(ValueError):
    """Two headers normalise to the same column name."""


def normalize_columns(df: DataFrame, style: str = "ascii") -> DataFrame:
    """Rename every column of ``df``; raise when two names collide."""
    new = [normalize_name(c, style) for c in df.columns]
    seen: dict[str, str] = {}
    for old, n in zip(df.columns, new):
        if n in seen:
            raise NameCollision(f"{seen[n]!r} and {old!r} both become {n!r}")
        seen[n] = old
    return df.toDF(*new)
