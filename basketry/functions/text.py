"""Column expressions for item names and for collections saved as Python-style text.

Everything here is a built-in Spark expression (regular expressions, ``transform``,
``filter``), so no row passes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes by default, in code-point order: \t \n \v \f \r, the
# separators \x1c-\x1f, ASCII space, NEL, NBSP, OGHAM SPACE MARK, EN QUAD..HAIR SPACE, LINE and
# PARAGRAPH SEPARATOR, NARROW NBSP, MEDIUM MATHEMATICAL SPACE and IDEOGRAPHIC SPACE.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# One quoted name of a Python literal: single or double quotes, backslash escapes.  Nothing here is
# ever given back once matched (possessive quantifiers), so names and lists of any length parse.
QUOTED_NAME = r"""'[^'\\]*+(?:\\[\s\S][^'\\]*+)*+'|"[^"\\]*+(?:\\[\s\S][^"\\]*+)*+\""""
_BODY = rf"\s*+(?:(?:{QUOTED_NAME})\s*+(?:,\s*+(?:{QUOTED_NAME})\s*+)*+(?:,\s*+)?)?"
# A whole cell: one quoted name, or a tuple, list or set of them, or set().
COLLECTION_LITERAL = (
    rf"\A\s*(?:(?:{QUOTED_NAME})|\({_BODY}\)|\[{_BODY}\]|\{{{_BODY}\}}|set\(\s*\))\s*\z"
)


def strip_outer(col: Column | str) -> Column:
    """Remove leading and trailing white space (tabs and Unicode spaces too).

    ``btrim`` with an explicit character set is compiled code, with no
    regular expression per row.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c.cast("string"), F.lit(WHITESPACE_CHARS))


def clean_item_array(col: Column | str) -> Column:
    """Strip each name, drop null and blank names, then sort and de-duplicate.

    The result is the canonical basket: sorted by code point, distinct, null-free.
    A null array stays null.
    """
    c = F.col(col) if isinstance(col, str) else col
    stripped = F.transform(c, lambda x: strip_outer(x))
    kept = F.filter(stripped, lambda x: x.isNotNull() & (x != F.lit("")))
    return F.array_sort(F.array_distinct(kept))


def parse_collection_literal(col: Column | str) -> Column:
    """Parse a Python-style literal of quoted names into an array, in written order.

    Accepts a list, tuple or set literal, ``set()`` or one bare quoted name; the
    quotes are removed and the escapes ``\\'``, ``\\"`` and ``\\\\`` undone.
    Anything else (null, truncated text, ``None``, ``nan``) gives null.  Names are
    returned exactly as written between their quotes.
    """
    c = F.col(col) if isinstance(col, str) else col
    tokens = F.regexp_extract_all(c, F.lit(QUOTED_NAME), 0)
    names = F.transform(
        tokens,
        lambda t: F.regexp_replace(F.substring(t, F.lit(2), F.length(t) - 2), r"\\([\s\S])", "$1"),
    )
    return F.when(c.rlike(COLLECTION_LITERAL), names)


def python_repr(col: Column) -> Column:
    """Quote one name the way Python's repr() does for plain text.

    Single quotes, unless the name holds a single quote and no double quote, in
    which case double quotes; backslashes are doubled and, inside single quotes,
    single quotes are escaped.
    """
    escaped = F.replace(col, F.lit("\\"), F.lit("\\\\"))
    use_double = col.contains("'") & ~col.contains('"')
    return F.when(use_double, F.concat(F.lit('"'), escaped, F.lit('"'))).otherwise(
        F.concat(F.lit("'"), F.replace(escaped, F.lit("'"), F.lit("\\'")), F.lit("'"))
    )


def list_literal(col: Column | str) -> Column:
    """Render an array as Python list text, e.g. ``['Cake', 'Tea']``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(F.lit("["), F.array_join(F.transform(c, python_repr), ", "), F.lit("]"))


def tuple_literal(col: Column | str) -> Column:
    """Render an array as Python tuple text: ``('A',)`` or ``('A', 'B')``."""
    c = F.col(col) if isinstance(col, str) else col
    body = F.array_join(F.transform(c, python_repr), ", ")
    return F.when(F.size(c) == 1, F.concat(F.lit("("), body, F.lit(",)"))).otherwise(
        F.concat(F.lit("("), body, F.lit(")"))
    )


def frozenset_literal(col: Column | str) -> Column:
    """Render an array as Python frozenset text, e.g. ``frozenset({'A', 'B'})``."""
    c = F.col(col) if isinstance(col, str) else col
    body = F.array_join(F.transform(c, python_repr), ", ")
    return F.when(F.size(c) == 0, F.lit("frozenset()")).otherwise(
        F.concat(F.lit("frozenset({"), body, F.lit("})"))
    )
