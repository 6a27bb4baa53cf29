"""Text comparison as the operational database does it.

Its string columns carry no explicit collation, so equality, uniqueness
and ordering ignore case and accents while spaces and punctuation still
count.  Spark's ``UNICODE_CI_AI`` collation (ICU root, primary strength)
gives the same comparison on the JVM side; joins and groupings on such
keys stay ordinary Spark operators.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COLLATION = "UNICODE_CI_AI"


def text_key(col: Column | str) -> Column:
    """A comparison key that ignores case and accents but not spaces."""
    return F.collate(F.col(col) if isinstance(col, str) else col, COLLATION)


def is_special(col: Column | str) -> Column:
    """Whether a text holds anything but printable ASCII.  Texts without such
    characters have equal keys exactly if they are equal in lower case."""
    return (F.col(col) if isinstance(col, str) else col).rlike(r"[^\x20-\x7E]")


def char_len(col: Column | str) -> Column:
    return F.char_length(F.col(col) if isinstance(col, str) else col)


def byte_len(col: Column | str) -> Column:
    return F.octet_length(F.col(col) if isinstance(col, str) else col)
