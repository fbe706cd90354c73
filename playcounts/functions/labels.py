"""Column expressions for genre labels."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_SEPARATORS = " \t\n-"


def normalize_label(label: Column | str) -> Column:
    """Remove separators and lowercase ASCII letters, leaving other characters unchanged."""
    return F.translate(label, ascii_uppercase + _SEPARATORS, ascii_lowercase)


def is_unlabelled(genre: Column) -> Column:
    """Check whether the genre is null or empty."""
    return genre.isNull() | (genre == "")
