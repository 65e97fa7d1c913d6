"""File-name and size-label expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Units of the human-readable size label, each 1024 times the one before.
SIZE_UNITS = ["B", "KB", "MB", "GB", "TB"]


def file_extension(name: Column) -> Column:
    """The lower-cased text after the last dot of a file name; null when the name has no dot."""
    return F.when(name.contains("."), F.lower(F.substring_index(name, ".", -1)))


def size_label(size_bytes: Column) -> Column:
    """Size as ``'<value with two decimals> <unit>'``, dividing by 1024 while at least 1024, at most four times."""
    size = size_bytes.cast("double")
    label = F.format_string("%.2f %s", size / F.lit(1024.0**4), F.lit(SIZE_UNITS[4]))
    for power in range(3, -1, -1):
        label = F.when(
            size < F.lit(1024.0 ** (power + 1)),
            F.format_string("%.2f %s", size / F.lit(1024.0**power), F.lit(SIZE_UNITS[power])),
        ).otherwise(label)
    return label
