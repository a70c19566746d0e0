"""Column expressions over the `doc_id` and `text` of a document."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Matches any whitespace run except a single space, which is common and needs no replacement.
_IRREGULAR_SPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def valid_utf8_text() -> Column:
    """Return the text with invalid UTF-8 sequences replaced, so it can be decoded safely."""
    return F.make_valid_utf8(text_or_empty())


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def collapse_spaces(text: Column) -> Column:
    """Replace each run of ASCII whitespace with a single space."""
    return F.regexp_replace(text, _IRREGULAR_SPACE_PATTERN, " ")


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether `doc_id` hashes to `fold`. Return false for null ids.

    The fold is the CRC-32 of the id as a string, modulo `n_folds`.
    """
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == fold, F.lit(False)
    )
