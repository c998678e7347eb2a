"""Column expressions for file names, labels and exact string comparison."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_PORTABLE_NAME_PATTERN = r"\A[a-z0-9][a-z0-9._-]{0,199}\z"
_READABLE_SUFFIX_LENGTH = 80
_MAX_PATH_BYTES, _MAX_NAME_BYTES = 1024, 255


def is_distinct_from(old: Column, new: Column) -> Column:
    """Check null-safe inequality: null differs from every non-null value, but equals null."""
    return ~old.eqNullSafe(new)


def file_name(path: Column) -> Column:
    """Return the basename of a path, or an empty string if it ends with a slash."""
    return F.substring_index(path, "/", -1)


def dated_label(prefix: str, day: Column, suffix: str) -> Column:
    """Concatenate ``prefix``, ``day`` formatted as YYYY-MM-DD, and ``suffix``."""
    return F.concat(F.lit(prefix), day.cast("string"), F.lit(suffix))


def safe_file_name(key: Column) -> Column:
    """Map a key to a unique file name that is safe from path traversal.

    Short, portable lowercase names are unchanged. Any other key becomes its SHA-256 hash, a tilde
    and a readable suffix, which also prevents collisions on case-insensitive file systems.
    """
    suffix = F.right(
        F.regexp_replace(key, "[^A-Za-z0-9.-]", "-"), F.lit(_READABLE_SUFFIX_LENGTH)
    )
    return F.when(key.rlike(_PORTABLE_NAME_PATTERN), key).otherwise(
        F.concat(F.sha2(key, 256), F.lit("~"), suffix)
    )


def is_safe_relative_path(path: Column) -> Column:
    """Check that a relative file path is valid on common file systems and has no path traversal."""

    def is_valid_segment(segment: Column) -> Column:
        return ~segment.isin("", ".", "..") & (
            F.octet_length(segment) <= _MAX_NAME_BYTES
        )

    meets_fs_limits = (F.octet_length(path) <= _MAX_PATH_BYTES) & ~path.contains("\0")
    return (
        path.isNotNull()
        & meets_fs_limits
        & F.forall(F.split(path, "/"), is_valid_segment)
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
