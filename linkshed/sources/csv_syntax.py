"""Shared grammar for splitting CSV text into records and fields.

A quote is special only at the start of a field. A quoted field extends to its closing quote and may contain commas,
line breaks and quotes escaped by doubling. Any other quote is literal. A record ends at an unquoted LF or CRLF.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, when

# These patterns behave the same in Java and Python. Doubled quotes match as adjacent quoted segments.
QUOTED_PATTERN = r'(?:"[^"]*+")'
FIELD_PATTERN = rf'{QUOTED_PATTERN}*+(?!")[^,\n]*+'
# Matches text whose last field has an opening quote but no closing quote.
UNCLOSED_QUOTE_PATTERN = rf'\A(?:{FIELD_PATTERN},)*+{QUOTED_PATTERN}*+"'
# Matches a record with its line break, or the remaining text. Most records have no quotes, so that case comes first.
RECORD_PATTERN = rf'[^"\n]*+\n|{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\n|[\s\S]+'


def ends_in_quotes(line: Column, starts_in_quotes: bool) -> Column:
    """Return whether the line ends inside a quoted field."""
    prefixed_line = concat(lit('"'), line) if starts_in_quotes else line
    return when(
        line.contains('"'), prefixed_line.rlike(UNCLOSED_QUOTE_PATTERN)
    ).otherwise(starts_in_quotes)


def split_fields_sql(record: str) -> str:
    """Build a SQL expression that strips a record's trailing line break and splits it into unquoted fields."""
    text = rf"trim(TRAILING '\r\n' FROM {record})"
    fields = f"regexp_extract_all({text} || ',', '({QUOTED_PATTERN}*+[^,]*+),')"
    unquoted = """if(field LIKE '"%"', replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    return f"""if(contains({record}, '"'), transform({fields}, field -> {unquoted}), split({text}, ','))"""
