"""Split a CSV line into fields using strict quoting rules.

``from_csv`` requires one schema for all rows and silently repairs malformed quotes. Each landing
file has its own header, and malformed lines must be quarantined rather than parsed leniently.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expr,
    length,
    lit,
    replace,
    startswith,
    substr,
    transform,
    when,
)

from ordermart.functions.text import quoted

# Matches a quoted, unquoted or empty field. Possessive quantifiers prevent backtracking,
# so long fields cannot overflow the stack.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",][^,]*+|)'


def split_fields(line: str) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    terminated_line = f"{quoted(line)} || ','"
    is_well_formed = rf"{terminated_line} RLIKE r'^(?:{_FIELD_PATTERN},)++\z'"
    return expr(
        f"if({is_well_formed}, regexp_extract_all({terminated_line}, r'({_FIELD_PATTERN}),'), NULL)"
    )


def ends_inside_quotes(line: Column) -> Column:
    """Check whether the line starts a record and ends inside an unterminated quoted field."""
    return line.rlike(rf'^\x{{FEFF}}?+(?:{_FIELD_PATTERN},)*+"(?:[^"]++|"")*+\z')


def unquote_fields(fields: Column) -> Column:
    """Strip the enclosing quotes from each quoted field and unescape its doubled quotes."""
    quote = lit('"')

    def unquote(field: Column) -> Column:
        inner = substr(field, lit(2), length(field) - 2)
        return coalesce(
            when(startswith(field, quote), replace(inner, lit('""'), quote)), field
        )

    return transform(fields, unquote)
