"""Parse municipality labels of the form ``Name (dddd)`` and derive file names from them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two distinct municipalities share this name, so it keeps its number. Other labels with the same
# name refer to a single renumbered municipality and are merged.
AMBIGUOUS_NAME = "Herøy"

_NUMBER_SUFFIX = r" \(([0-9]{4})\)\z"
_ASCII_SPELLINGS = {"æ": "ae", "ø": "oe", "å": "aa"}


def municipality_number(label: Column | str) -> Column:
    """Extract a label's four-digit suffix, preserving leading zeros; null if there is none."""
    return F.nullif(F.regexp_extract(label, _NUMBER_SUFFIX, 1), F.lit(""))


def without_number(label: Column | str) -> Column:
    """Strip the municipality number suffix from a label."""
    return F.regexp_replace(label, _NUMBER_SUFFIX, "")


def municipality_name(label_column: str) -> Column:
    """Normalise a label column to the municipality name used in the consolidated table."""
    base_name = without_number(label_column)
    return F.coalesce(F.nullif(base_name, F.lit(AMBIGUOUS_NAME)), label_column)


def safe_file_stem(name: Column) -> Column:
    """Build a readable, portable file stem that is unique to each name.

    The hash suffix disambiguates names that differ only in case, accents, punctuation or length.
    """
    slug = F.lower(name)
    for letter, replacement in _ASCII_SPELLINGS.items():
        slug = F.replace(slug, F.lit(letter), F.lit(replacement))
    slug = F.left(F.regexp_replace(slug, "[^a-z0-9]+", "-"), F.lit(48))
    stem = F.concat(slug, F.lit("-"), F.lower(F.hex(F.xxhash64(name))))
    return F.coalesce(stem, F.lit("unassigned"))
