"""SQL templates for expressions that are repeated for every column of a wide table.

Each Column API call is a round trip to the JVM, which adds up to seconds across a panel's features.
A template needs only one call per column. ``{x}`` is the placeholder for the column name.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def apply_template(template: str, col_name: str, **extra_cols: str) -> Column:
    """Apply `template` to `col_name`; `extra_cols` maps other placeholders to column names."""
    quoted_cols = {
        placeholder: _quote_identifier(column)
        for placeholder, column in extra_cols.items()
    }
    return expr(template.format(x=_quote_identifier(col_name), **quoted_cols))


def apply_template_to_columns(
    template: str, col_names: Iterable[str]
) -> dict[str, Column]:
    """Apply `template` to each column and return a mapping for ``withColumns``."""
    return {name: apply_template(template, name) for name in col_names}


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
