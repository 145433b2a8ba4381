"""Text cleaning: edge white space, header names and ids written as text."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.isspace() accepts: ASCII controls \t \n \v \f \r,
# the separators \x1c-\x1f, space, NEL, no-break space and the Unicode spaces.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(c: Column | str) -> Column:
    """Remove leading and trailing white space, tabs and Unicode spaces included.

    Spark's plain ``trim`` removes only the space character.
    """
    return F.btrim(c if isinstance(c, Column) else F.col(c), F.lit(WHITESPACE))


def parse_id(c: Column | str) -> Column:
    """Read an id written as text: stripped, base-10 digits only, else NULL."""
    s = strip(c)
    return F.when(s.rlike(r"^[+-]?[0-9]+$"), s.try_cast("bigint"))


_NON_WORD = re.compile(r"[^\w]")


def normalize_header(name: str) -> str:
    """Header to a lower-case word name: strip, lower, space to '_', drop non-word characters."""
    return _NON_WORD.sub("", name.strip().lower().replace(" ", "_"))
