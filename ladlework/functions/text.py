"""Normalization of user-entered text. Trimming removes only U+0020; tabs and accents are kept."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ladlework.functions import ColumnOrName


def normalize_place(name: ColumnOrName) -> Column:
    """Trim and uppercase a city or state name for matching."""
    return F.upper(F.trim(name))


def normalize_text(text: ColumnOrName) -> Column:
    """Trim and lowercase an email or search term for matching, returning null if empty."""
    return F.nullif(F.lower(F.trim(text)), F.lit(""))


def remove_quotes(text: ColumnOrName) -> Column:
    """Remove all double quotes from the text."""
    return F.replace(text, F.lit('"'), F.lit(""))


def clean_label(label: ColumnOrName) -> Column:
    """Remove double quotes from a tag or ingredient and trim it. The result may be empty."""
    return F.trim(remove_quotes(label))


def normalize_labels(labels: ColumnOrName) -> Column:
    """Clean, deduplicate and sort an array of labels, dropping empty values."""
    cleaned = F.filter(F.transform(labels, clean_label), lambda label: label != "")
    return F.sort_array(F.array_distinct(cleaned))


def full_name(first_name: ColumnOrName, last_name: ColumnOrName) -> Column:
    """Concatenate first and last names with a space, returning null if either is null."""
    return F.concat(first_name, F.lit(" "), last_name)
