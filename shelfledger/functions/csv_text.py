"""Strict parsing of individual CSV records inside the JVM.

``from_csv`` cannot handle a header that varies by row, and it repairs or coerces input that the
feed format forbids: unclosed quotes, padded numbers, ``1,250`` as money. These expressions return
null instead, so that the record can be quarantined. Arguments are SQL expression strings.
"""

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfledger.schemas import MONEY_TYPE, quoted

DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"

# The feed's expected text format for each SQL type.
VALUE_PATTERNS = {
    "int": r"-?\d+",
    "bigint": r"-?\d+",
    "double": r"-?\d+(?:\.\d+)?",
    MONEY_TYPE: r"-?\d+(?:\.\d{1,2})?",
    "date": DATE_PATTERN,
    "boolean": "true|false",
}

# CSV writers can also serialize doubles in scientific notation, or as NaN or Infinity.
WRITER_PATTERNS = {
    **VALUE_PATTERNS,
    "double": r"-?\d+(?:\.\d+)?(?:[Ee][-+]?\d+)?|NaN|-?Infinity",
}

Patterns = Mapping[str, str]

# Candidate types for schema inference. The three numeric types are in widening order.
INFERRED_TYPES = ("int", "bigint", "double", "date", "boolean", "string")

# Possessive quantifiers keep Java's matcher from recursing, so fields may be of any length.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|[^",]*+)'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_FIELD_TEXT = rf'"?+((?<="){_QUOTED_TEXT}|[^",]*+)"?,'


def _matches(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'\A(?:{pattern})\z'"


def split_record(text: str) -> Column:
    """Split a CSV record into unquoted fields, or return null if its quoting is malformed."""
    return F.expr(f"""CASE
          WHEN NOT contains({text}, '"') THEN split({text}, ',')
          WHEN {_matches(text, _RECORD)} THEN transform(
            regexp_extract_all(concat({text}, ','), r'{_FIELD_TEXT}', 1),
            field -> replace(field, '""', '"'))
        END""")


def header_names(text: str) -> Column:
    """Parse a header into lowercase column names, or return null if its quoting is malformed.

    Intended for a small number of headers. Spark's ``lower`` loads its Unicode tables on first use,
    which takes over a second per JVM, so ASCII-only headers bypass it.
    """
    return split_record(
        f"""IF(octet_length({text}) = length({text}),
               translate({text}, '{ascii_uppercase}', '{ascii_lowercase}'), lower({text}))"""
    )


def parse_value(
    text: str, sql_type: str, patterns: Patterns = VALUE_PATTERNS
) -> Column:
    """Cast a field to ``sql_type``, or return null if it is invalid in the feed's format."""
    if sql_type == "string":
        return F.expr(text)
    matches_format = _matches(text, patterns[sql_type])
    return F.expr(f"CASE WHEN {matches_format} THEN try_cast({text} AS {sql_type}) END")


def parse_value_or_fail(
    name: str, sql_type: str, patterns: Patterns = VALUE_PATTERNS
) -> Column:
    """Cast the string column ``name`` to ``sql_type``, failing the job on an invalid value."""
    text = F.col(quoted(name))
    if sql_type == "string":
        return text
    parse_error = F.raise_error(
        F.concat(F.lit(f"Not a value of {name} {sql_type}: "), text)
    )
    # This literal is unreachable. It lets Spark infer that only an empty field yields null, so a
    # join's null filter checks the raw text instead of parsing it a second time.
    placeholder = F.lit("1970-01-01" if sql_type == "date" else "0").cast(sql_type)
    value = F.coalesce(
        parse_value(quoted(name), sql_type, patterns), parse_error, placeholder
    )
    return F.when(text != "", value).alias(name)


def narrowest_type_index(text: str, patterns: Patterns = VALUE_PATTERNS) -> Column:
    """Return the index of a field's narrowest type in ``INFERRED_TYPES``; null if it is empty."""
    rank = INFERRED_TYPES.index
    return F.expr(f"""CASE
          WHEN {text} IS NULL OR {text} = '' THEN NULL
          WHEN {_matches(text, patterns["double"])} THEN CASE
            WHEN contains({text}, '.') THEN {rank("double")}
            WHEN try_cast({text} AS bigint) BETWEEN {-(2**31)} AND {2**31 - 1} THEN {rank("int")}
            WHEN try_cast({text} AS bigint) IS NOT NULL THEN {rank("bigint")}
            ELSE {rank("double")} END
          WHEN {_matches(text, DATE_PATTERN)} AND try_cast({text} AS date) IS NOT NULL
            THEN {rank("date")}
          WHEN {text} IN ('true', 'false') THEN {rank("boolean")}
          ELSE {rank("string")}
        END""")


def common_type(type_index: str) -> Column:
    """Aggregate type indexes to the narrowest common type name; string if all fields are empty."""
    type_names = ", ".join(f"'{name}'" for name in INFERRED_TYPES)
    all_numeric = f"max({type_index}) <= {INFERRED_TYPES.index('double')}"
    return F.expr(f"""CASE WHEN {all_numeric} OR min({type_index}) = max({type_index})
            THEN get(array({type_names}), max({type_index})) ELSE 'string' END""")
