"""Helpers for quoting column names and normalising export headers."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, translate

# The characters that ``str.strip`` removes, as a Java character class.
_WHITE_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def normalize_header(name: str) -> str:
    """Strip surrounding whitespace from a header name, then remove all double quotes."""
    return name.strip().replace('"', "")


def normalize_header_column(name: Column) -> Column:
    """Apply the :func:`normalize_header` rules to a column of header names."""
    stripped = regexp_replace(name, rf"\A{_WHITE_SPACE}+|{_WHITE_SPACE}+\z", "")
    return translate(stripped, '"', "")
