"""Column expressions for text processing. Words are delimited by ASCII whitespace."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Matches any whitespace run except a single space, the common case, which needs no replacement.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def text_or_empty(name: str = "text") -> Column:
    """Return the named column with nulls replaced by empty strings."""
    return coalesce(col(name), lit(""))


def words(text: Column) -> Column:
    """Split the text into an array of words, in order."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Count the words in the text."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def normalise_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace into a single space."""
    return regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " ")
