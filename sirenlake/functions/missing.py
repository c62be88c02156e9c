"""Missing-value predicates, from narrowest to broadest: null, empty, blank.

The CSV reader converts empty fields to null, the text reader keeps ``''``, and exports pad some
fields with spaces, so each rule must specify which definition it uses. These predicates never
return null.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from sirenlake.functions.names import quoted


def all_not_null(*names: str) -> Column:
    """Check that no given column is null. Unlike ``dropna``, this is pushed down to the scan."""
    return expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in names))


def is_empty(name: str) -> Column:
    """Check whether the value is null or ``''``."""
    return expr(f"{quoted(name)} IS NULL OR string({quoted(name)}) = ''")


def is_blank(name: str) -> Column:
    """Check whether the value is null, ``''`` or only spaces. Tabs do not count as blank."""
    text_sql = f"string({quoted(name)})"
    # trim copies the string, so only apply it to the few values that sort before '!', the first
    # visible character.
    return expr(
        f"{quoted(name)} IS NULL OR ({text_sql} < '!' AND trim({text_sql}) = '')"
    )
