"""Expressions for parsing RFC 4180 CSV text in a column. None of them raise on malformed quoting.

A quote only opens a quoted field at the start of the field. Elsewhere (``5" nail``) it is literal.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    regexp_extract_all,
    split,
    when,
)

from sirenlake.functions.names import quoted

# Multiline records larger than this are treated as malformed quoting rather than as one record.
MAX_RECORD_BYTES = 64 << 20

# Possessive quantifiers prevent recursion in the regex engine, regardless of field length.
_QUOTED_CONTENT = r'[^"]*+(?:""[^"]*+)*+'
_QUOTED_FIELD = rf'"{_QUOTED_CONTENT}"'
_WHOLE_FIELD = rf'(?:{_QUOTED_FIELD}|(?!")[^,\n]*+)'
_FIELDS_THEN_OPEN_QUOTE = rf'(?:(?:{_QUOTED_FIELD}|(?!"))[^,]*+,)*+"{_QUOTED_CONTENT}\z'


def opens_multiline_record(line_col: str) -> Column:
    """Check whether a line that starts a record ends inside a quoted field."""
    return col(line_col).contains('"') & col(line_col).rlike(
        rf"\A{_FIELDS_THEN_OPEN_QUOTE}"
    )


def closes_multiline_record(line_col: str) -> Column:
    """Check whether a line that starts inside a quoted field ends outside quotes."""
    unclosed_pattern = rf'\A{_QUOTED_CONTENT}(?:\z|"[^,]*+,{_FIELDS_THEN_OPEN_QUOTE})'
    return col(line_col).contains('"') & ~col(line_col).rlike(unclosed_pattern)


def is_single_record(text_col: str) -> Column:
    """Check that quoted fields end at their closing quote and unquoted fields have no newline."""
    return col(text_col).rlike(rf"\A{_WHOLE_FIELD}(?:,{_WHOLE_FIELD})*+\r?\z")


def split_raw_fields(record_col: str, max_fields: int | None = None) -> Column:
    """Split a record into an array of fields, keeping quotes and trimming trailing CRs.

    Fields after the first ``max_fields`` may be left unsplit.
    """
    text = expr(rf"trim(TRAILING '\r' FROM {quoted(record_col)})")
    regex_fields = regexp_extract_all(
        concat(text, lit(",")), lit(rf"({_QUOTED_FIELD}|[^,]*+),")
    )
    split_fields = split(text, ",", max_fields + 1 if max_fields else -1)
    return when(text.contains('"'), regex_fields).otherwise(split_fields)


def unquote(field_sql: str) -> Column:
    """Strip enclosing quotes and unescape doubled quotes in a field given as a SQL expression."""
    unescaped_sql = (
        f"""replace(substr({field_sql}, 2, length({field_sql}) - 2), '""', '"')"""
    )
    return expr(f"""if({field_sql} LIKE '"%"', {unescaped_sql}, {field_sql})""")


def parse_field(field_sql: str) -> Column:
    """Like :func:`unquote`, but return null for an empty field."""
    return when(expr(f"""{field_sql} NOT IN ('', '""')"""), unquote(field_sql))
