"""Text column expressions shared by several operators."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import length, lower, octet_length, sha2, translate, when


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses ``lower``, which is equivalent and much faster."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def sha256(value: Column | str) -> Column:
    """Return the lowercase hex SHA-256 digest of a binary or UTF-8 string column."""
    return sha2(value, 256)
