"""Text column expressions shared by the operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Only the six ASCII whitespace characters delimit words. Others, such as a no-break space, do not.
WHITESPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]*"


def text_or_empty(col_name: str = "text") -> Column:
    return F.coalesce(F.col(col_name), F.lit(""))


def words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z only, so the result is independent of locale and Unicode version."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``func`` references it.

    Spark would otherwise re-evaluate it for each reference inside a higher-order function.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def is_held_out(doc_id: Column, num_folds: int) -> Column:
    """Return true for null ids and one in ``num_folds`` documents, by CRC-32 of the id string."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % num_folds == 0, F.lit(True))
