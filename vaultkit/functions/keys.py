"""Column builders for business keys, hash keys and hash diffs.

Every function here returns a Spark ``Column`` so key derivation runs inside
whole-stage code generation; nothing is hashed in Python.

The normalisation rule shared by all keys:

* ``normalise(x)``  upper-case of ``x`` with outer spaces removed, or the text
  ``<NULL>`` when ``x`` is NULL.
* ``hash_key(x)``   lowercase hex MD5 of ``normalise(x)``.
* ``composite_hash_key(a, b, ...)`` MD5 of the normalised parts joined by ``^^``.

Case and outer spaces of a whole key therefore never change its hash.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands in for a NULL key part before hashing.
NULL_TOKEN = "<NULL>"
# Separator between the parts of a composite hash key.
COMPOSITE_SEPARATOR = "^^"
# Text used for a missing postal code inside business keys.
MISSING_ZIP = "NULL"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing ASCII spaces only (other blanks are kept)."""
    return F.trim(_col(c))


def normalise(c: Column | str) -> Column:
    return F.upper(strip_spaces(F.coalesce(_col(c), F.lit(NULL_TOKEN))))


def hash_key(c: Column | str) -> Column:
    """Hub-style hash key of one text value."""
    return F.md5(normalise(c))


def composite_hash_key(*parts: Column | str) -> Column:
    """Order-sensitive hash of several parts; hex digests given as parts are upper-cased."""
    if not parts:
        raise ValueError("a composite hash key needs at least one part")
    return F.md5(F.concat_ws(COMPOSITE_SEPARATOR, *[normalise(p) for p in parts]))


def strict_concat(*parts: Column | str) -> Column:
    """Concatenate text; the result is NULL as soon as any part is NULL."""
    return F.concat(*[_col(p) for p in parts])


def joined_key(sep: str, *parts: Column | str) -> Column:
    """Business key made of parts joined by ``sep``; NULL if any part is NULL."""
    cols: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            cols.append(F.lit(sep))
        cols.append(_col(p))
    return F.concat(*cols)


def zip_text(c: Column | str) -> Column:
    """Postal code as decimal text, or ``NULL`` when missing."""
    return F.coalesce(_col(c).cast("string"), F.lit(MISSING_ZIP))


def concat_hash_diff(*attrs: Column | str) -> Column:
    """Hash diff over attributes glued without a delimiter (NULL if any is NULL)."""
    return hash_key(strict_concat(*attrs))


def delimited_hash_diff(*attrs: Column | str) -> Column:
    """Hash diff over attributes joined with the composite separator."""
    return composite_hash_key(*attrs)


def iso_date_text(c: Column | str) -> Column:
    """Date as ISO text (yyyy-MM-dd); NULL stays NULL."""
    return F.date_format(_col(c), "yyyy-MM-dd")
