"""Text helpers for place names, all native column expressions.

``fold`` produces the comparison form of a name: accents removed, lower case,
only letters, digits and single spaces.  ``replace_first`` changes only the
first occurrence of a literal, as the address rewrite rules require (Spark's
``regexp_replace`` changes every occurrence).
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _accent_table() -> tuple[str, str]:
    """Accented Latin letters and their base letters, derived from Unicode decomposition.

    Covers all Latin blocks with such letters (U+00C0 to U+024F and U+1E00 to U+1EFF): every
    letter whose canonical decomposition starts with an ASCII letter followed by
    combining marks maps to that ASCII letter.
    """
    src, dst = [], []
    for cp in (*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)):
        ch = chr(cp)
        parts = unicodedata.normalize("NFD", ch)
        if len(parts) > 1 and parts[0].isascii() and parts[0].isalpha():
            src.append(ch)
            dst.append(parts[0])
    return "".join(src), "".join(dst)


ACCENTED, UNACCENTED = _accent_table()


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def fold(col: Column | str) -> Column:
    """Comparison form: no accents, lower case, letters/digits/spaces, single spaces."""
    s = F.translate(F.lower(_c(col)), ACCENTED, UNACCENTED.lower())
    s = F.regexp_replace(s, r"[^\p{L}\p{N} ]", "")
    return F.trim(F.regexp_replace(s, " +", " "))


def sort_words(folded: Column) -> Column:
    """Words of a folded name in code-point order, joined by single spaces."""
    return F.array_join(F.array_sort(F.split(folded, " ")), " ")


def replace_first(col: Column | str, old: str, new: str) -> Column:
    """Replace only the first occurrence of the literal ``old``; case-sensitive."""
    col = _c(col)
    pos = F.locate(old, col)
    head = F.substring(col, F.lit(1), pos - 1)
    tail = F.substring(col, pos + len(old), F.lit(2 ** 31 - 1))
    return F.when(pos > 0, F.concat(head, F.lit(new), tail)).otherwise(col)


def strip_prefix(col: Column | str, prefix: str) -> Column:
    """Remove ``prefix`` only where the value starts with it."""
    col = _c(col)
    rest = F.substring(col, len(prefix) + 1, 2 ** 31 - 1)
    return F.when(col.startswith(prefix), rest).otherwise(col)


def bigrams(folded: Column) -> Column:
    """Distinct two-character substrings; empty for strings shorter than two."""
    n = F.length(folded)
    grams = F.transform(F.sequence(F.lit(1), n - 1), lambda i: F.substring(folded, i, 2))
    return F.when(n >= 2, F.array_distinct(grams)).otherwise(F.array().cast("array<string>"))
