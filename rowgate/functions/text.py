"""Locale-independent case conversion and string predicates."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_upper(text: Column | str) -> Column:
    """Convert a-z to uppercase, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def ascii_lower(text: Column | str) -> Column:
    """Convert A-Z to lowercase, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def consists_of(text: Column | str, characters: str) -> Column:
    """Return whether `text` contains only `characters`: true for "", null for null."""
    return F.ltrim(text, F.lit(characters)) == ""
