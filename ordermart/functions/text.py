"""Parse values from the string columns of an export.

Spark's casts accept values that the export format does not (``NAN``, ``5d``, ``2024-1``), so each
cast is guarded by a regex. All parsers take a column name and never raise on malformed input.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    lower,
    to_timestamp_ntz,
    translate,
    try_to_timestamp,
    when,
)

# Tokens that spreadsheets and export tools use for missing values.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Either one token list for all columns, or per-column overrides of the default list.
MissingTokens = Sequence[str] | Mapping[str, Sequence[str]]

NUMBER_PATTERN = r"^ *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
NUMBER_LIMIT = 1e9

DATE_PATTERN = r"^\d{4}-\d\d-\d\d(?: \d\d:\d\d:\d\d)?\z"
# Years outside this range are sentinel values, such as 9999-12-31 for "open".
FIRST_YEAR, LAST_YEAR = 1678, 2261


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator, for use as a top-level column.

    Otherwise Spark inlines the expression into every filter on it and parses the text repeatedly.
    """
    return explode(array(value))


def get_missing_tokens(column: str, tokens: MissingTokens) -> Sequence[str]:
    return tokens.get(column, MISSING_TOKENS) if isinstance(tokens, Mapping) else tokens


def missing_tokens_excluding(**valid_values: Sequence[str]) -> MissingTokens:
    """Return the default tokens per column, excluding valid values such as ``region=["NA"]``."""
    return {
        column: [token for token in MISSING_TOKENS if token not in excluded]
        for column, excluded in valid_values.items()
    }


def null_if_missing(column: str, tokens: MissingTokens = MISSING_TOKENS) -> Column:
    """Replace values that match one of ``tokens`` with null. Tokens must not contain commas."""
    tokens = get_missing_tokens(column, tokens)
    if not tokens:
        return col(quoted(column))
    if any("," in token for token in tokens):
        raise ValueError("A missing-value token cannot hold a comma")
    column_sql = quoted(column)
    # Unlike IN, find_in_set is a single call, keeping the generated code small enough to compile.
    return expr(
        f"if(find_in_set({column_sql}, {_sql_string_literal(','.join(tokens))}) > 0, NULL, {column_sql})"
    )


def is_present(column: str, tokens: MissingTokens = MISSING_TOKENS) -> Column:
    """Check that the value is neither null nor a missing-value token."""
    return isnotnull(null_if_missing(column, tokens))


def to_number(column: str) -> Column:
    """Parse a decimal string as a double; return null if invalid or its magnitude is >= 1e9."""
    column_sql = quoted(column)
    parsed = f"try_cast({column_sql} AS DOUBLE)"
    matches_format = f"{column_sql} RLIKE r'{NUMBER_PATTERN}'"
    # Check the regex first to avoid the exception overhead of a failed cast.
    return expr(
        f"if({matches_format} AND abs({parsed}) < {NUMBER_LIMIT:e}, {parsed}, NULL)"
    )


def to_timestamp(column: str) -> Column:
    """Parse an ISO date or datetime as TIMESTAMP_NTZ; return null if invalid or out of range."""
    column_sql = quoted(column)
    in_range = f"{column_sql} >= '{FIRST_YEAR}' AND {column_sql} < '{LAST_YEAR + 1}'"
    matches_format = f"{column_sql} RLIKE r'{DATE_PATTERN}'"
    return expr(
        f"if({in_range} AND {matches_format}, try_cast({column_sql} AS TIMESTAMP_NTZ), NULL)"
    )


def to_iso_text(column: str, date_format: str) -> Column:
    """Convert dates in ``date_format`` (e.g. ``dd.MM.yyyy``) to ISO; other text is unchanged."""
    matches_format = isnotnull(try_to_timestamp(column, lit(date_format)))
    parsed = to_timestamp_ntz(column, lit(date_format))
    return when(matches_format, parsed.cast("string")).otherwise(col(column))


def normalize_company_name(column: str) -> Column:
    """Normalize a company name for matching: lowercase it and remove spaces, periods and commas.

    Returns null if the name is missing or normalizes to an empty string or ``unknown``.
    """
    normalized = translate(lower(null_if_missing(column)), " .,", "")
    return when(~normalized.isin("", "unknown"), normalized)
