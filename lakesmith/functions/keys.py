"""Business keys and fingerprints.

The recipes are not interchangeable; each serves one purpose:

* ``row_hash``       MD5 change fingerprint for SCD merges.  Case- and
                     space-sensitive; a NULL value hashes like ``''``.
* ``hash_key``       SHA-256 hub key.  Ignores case and outer spaces
                     (U+0020 only, tabs are kept); a NULL key stays NULL.
* ``link_hash_key``  SHA-256 over several business keys in order; never NULL.
* ``hash_diff``      SHA-256 satellite fingerprint; ignores case and outer
                     spaces, NULL hashes like ``''``.

All of them hash the UTF-8 text of the values and join parts with ``'||'``.
Upper-casing is Spark's full Unicode mapping (``ß`` becomes ``SS``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "||"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _text(c: str | Column) -> Column:
    return _col(c).cast("string")


def normalise_key(c: str | Column) -> Column:
    """Business key text with outer spaces removed and upper-cased."""
    return F.upper(F.trim(_text(c)))


def row_hash(*cols: str | Column) -> Column:
    """Lower-case hex MD5 of ``c1 || '||' || c2 ...`` with NULL read as ``''``."""
    return F.md5(F.concat_ws(SEPARATOR, *[F.coalesce(_text(c), F.lit("")) for c in cols]))


def hash_key(c: str | Column) -> Column:
    """Lower-case hex SHA-256 of the normalised key text; NULL stays NULL."""
    return F.sha2(normalise_key(c), 256)


def link_hash_key(*cols: str | Column) -> Column:
    """SHA-256 over the normalised texts of several keys, in order; NULL reads ``''``."""
    parts = [F.coalesce(normalise_key(c), F.lit("")) for c in cols]
    return F.sha2(F.concat_ws(SEPARATOR, *parts), 256)


def hash_diff(*cols: str | Column, skip_nulls: bool = False) -> Column:
    """SHA-256 satellite fingerprint over trimmed, upper-cased attribute texts.

    NULL reads as ``''`` so that ``(NULL, 'X')`` and ``('X', NULL)`` differ.
    ``skip_nulls=True`` drops NULL parts instead, which makes those two
    collide; it exists only to reproduce fingerprints computed that way.
    """
    if skip_nulls:
        parts = [normalise_key(c) for c in cols]
    else:
        parts = [F.coalesce(normalise_key(c), F.lit("")) for c in cols]
    return F.sha2(F.concat_ws(SEPARATOR, *parts), 256)


def composite_key(*cols: str | Column, sep: str = "-") -> Column:
    """Readable key such as ``200000123-P00000042``; NULL parts are skipped."""
    return F.concat_ws(sep, *[_text(c) for c in cols])
