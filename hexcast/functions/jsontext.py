"""Strict reading of JSON text: whole documents only, strings told from objects, numbers as written.

Spark's parser stops at the end of the first value and returns nested values, and strings that look like
them, as the same text.  A marker, a code point that Unicode reserves for internal use, keeps them apart.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MARK = "\ufdd0"
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
#: What lies before a number outside strings, and the number.
_NUMBER = (r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
           r'(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+)(?![\w.+-])')


def mark_numbers(text: Column) -> Column:
    """JSON text whose numbers are marked strings, so that parsing keeps their digits."""
    return F.regexp_replace(text, F.lit(_NUMBER), F.lit(f'$1"{MARK}$2"'))


def json_object(text: Column) -> Column:
    """The text of a document that is one JSON object; null for any other text.

    Strings in it that begin with a brace are marked: only objects begin with one.
    """
    marked = F.replace(text, F.lit('"{'), F.lit(f'"{MARK}{{'))
    # The second element is only there if the document ends where its value does.
    parts = F.from_json(F.concat(F.lit("["), marked, F.lit(f',"{MARK}"]')), "array<string>", STRICT)
    return F.when((F.size(parts) == 2) & (parts[1] == MARK) & parts[0].startswith("{"), parts[0])


def unmarked(text: Column) -> Column:
    """Text read from a marked document, as it was written there."""
    return F.regexp_replace(text, F.lit(f'"{MARK}([-+.0-9eE]+)"|{MARK}'), F.lit("$1"))
