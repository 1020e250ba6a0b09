"""Place keys: states, regions, geocodes and accent-folded names.

Places nest by prefix: census sector (15 digits) -> municipality geocode
(first 7) -> state (first 2) -> region.
"""

from __future__ import annotations

import unicodedata
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# IBGE numeric state codes and their two-letter abbreviations (27 states).
STATE_CODES = {
    "11": "RO", "12": "AC", "13": "AM", "14": "RR", "15": "PA", "16": "AP", "17": "TO",
    "21": "MA", "22": "PI", "23": "CE", "24": "RN", "25": "PB", "26": "PE", "27": "AL",
    "28": "SE", "29": "BA",
    "31": "MG", "32": "ES", "33": "RJ", "35": "SP",
    "41": "PR", "42": "SC", "43": "RS",
    "50": "MS", "51": "MT", "52": "GO", "53": "DF",
}

# The five macro-regions, with the numeric code used as a model feature.
REGIONS = {
    "Norte": ["AC", "AM", "AP", "PA", "RO", "RR", "TO"],
    "Nordeste": ["AL", "BA", "CE", "MA", "PB", "PE", "PI", "RN", "SE"],
    "Centro-Oeste": ["DF", "GO", "MS", "MT"],
    "Sudeste": ["ES", "MG", "RJ", "SP"],
    "Sul": ["PR", "RS", "SC"],
}
REGION_CODES = {"Norte": 0, "Nordeste": 1, "Centro-Oeste": 2, "Sudeste": 3, "Sul": 4}

UF_REGION = {uf: name for name, ufs in REGIONS.items() for uf in ufs}
UFS = sorted(STATE_CODES.values())


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _literal_map(d: dict) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(d.items())])


def state_of(geocode: Column | str) -> Column:
    """Two-letter state of a geocode from its first two digits; NULL if unknown."""
    prefix = F.substring(_col(geocode).cast("string"), 1, 2)
    return F.try_element_at(_literal_map(STATE_CODES), prefix)


def region_of(uf: Column | str) -> Column:
    """Region name of a two-letter state, NULL for anything else."""
    return F.try_element_at(_literal_map(UF_REGION), _col(uf))


def region_code(uf: Column | str) -> Column:
    """0-4 for Norte, Nordeste, Centro-Oeste, Sudeste, Sul; -1 when unknown."""
    codes = {uf: REGION_CODES[name] for uf, name in UF_REGION.items()}
    return F.coalesce(F.try_element_at(_literal_map(codes), _col(uf)), F.lit(-1))


def ufs_of_region(region: str) -> list[str]:
    if region not in REGIONS:
        raise ValueError(f"unknown region {region!r}")
    return REGIONS[region]


def _fold_table() -> tuple[str, str]:
    """Letters whose canonical decomposition is an ASCII letter plus marks.

    Built from Unicode data rather than typed in, so it covers the Latin
    blocks completely.
    """
    src, dst = [], []
    for cp in chain(range(0x00C0, 0x0250), range(0x1E00, 0x1F00)):
        ch = chr(cp)
        nfd = unicodedata.normalize("NFD", ch)
        if len(nfd) > 1 and nfd[0].isascii() and all(unicodedata.combining(m) for m in nfd[1:]):
            src.append(ch)
            dst.append(nfd[0])
    return "".join(src), "".join(dst)


_FOLD_SRC, _FOLD_DST = _fold_table()


def fold_name(c: Column | str) -> Column:
    """Accent-folded matching key: decompose, drop non-ASCII, lower-case, trim.

    Precomposed letters map to their base letter; combining marks of names
    already in decomposed form are non-ASCII and dropped.
    """
    base = F.translate(_col(c), _FOLD_SRC, _FOLD_DST)
    return F.trim(F.lower(F.regexp_replace(base, r"[^\x00-\x7F]", "")))


def geocode_from_text(c: Column | str) -> Column:
    """Exactly-7-digit geocode from text (trimmed, one trailing '.0' removed)."""
    s = F.regexp_replace(F.trim(_col(c)), r"\.0$", "")
    return F.when(s.rlike(r"^[0-9]{7}$"), s.cast("bigint"))


def place_bucket(geocode: Column | str, n: int = 1000) -> Column:
    """Stable hash bucket of a geocode: first 8 hex digits of MD5, mod n."""
    h = F.conv(F.substring(F.md5(_col(geocode).cast("string")), 1, 8), 16, 10).cast("bigint")
    return F.pmod(h, F.lit(n)).cast("int")
