"""Expressions for parsing delimited lines whose encoding and separator vary by row.

Spark's CSV reader supports one encoding, separator and column order per scan. These expressions
read them from columns instead, so a single scan can handle any number of layouts.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitalake.functions.sqltext import identifier, literal

UTF_8 = "UTF-8"
LATIN_1 = "ISO-8859-1"

_QUOTED_FIELD_PATTERN = '"(?:[^"]++|"")*+"'


def decode_text(raw: str, encoding: str) -> Column:
    """Decode bytes with the row's encoding (UTF-8 or ISO-8859-1), stripping a trailing CR."""
    raw = identifier(raw)
    encoding = identifier(encoding)
    body = f"if(endswith({raw}, X'0D'), substring({raw}, 1, length({raw}) - 1), {raw})"
    return F.expr(
        f"if({encoding} = '{LATIN_1}', decode({body}, '{LATIN_1}'), string({body}))"
    )


def strip_byte_order_mark(raw: str) -> Column:
    """Strip a leading UTF-8 byte order mark (BOM) from a binary column."""
    raw = identifier(raw)
    return F.expr(f"if(startswith({raw}, X'EFBBBF'), substring({raw}, 4), {raw})")


def split_fields(line: str, separator: str) -> Column:
    """Split a line into unquoted, untrimmed fields. The separator must be a punctuation character.

    A double-quoted field may contain separators, and quotes inside it are escaped by doubling.
    Most lines have no quotes and use a plain split.
    """
    line = identifier(line)
    separator = identifier(separator)
    escaped_sep = rf"concat(r'\', {separator})"
    field_pattern = f"concat('(', {literal(_QUOTED_FIELD_PATTERN)}, '|[^', {escaped_sep}, ']*+)', {escaped_sep})"
    return F.expr(f"""if(
            NOT contains({line}, '"'),
            split({line}, {escaped_sep}),
            transform(
                regexp_extract_all(concat({line}, {separator}), {field_pattern}),
                cut -> if(cut LIKE '"%"', replace(substr(cut, 2, length(cut) - 2), '""', '"'), cut)
            )
        )""")


def count_fields(line: str, separator: str) -> Column:
    """Count a line's fields, ignoring separators inside double quotes. An empty line has 0."""
    line = identifier(line)
    separator = identifier(separator)
    outside_quotes = f"""if(contains({line}, '"'), regexp_replace({line}, '"[^"]*+"?', ''), {line})"""
    separator_count = f"octet_length({outside_quotes}) - octet_length(replace({outside_quotes}, {separator}))"
    return F.expr(f"if({line} = '', 0, 1 + {separator_count})")


def has_unclosed_quote(line: str) -> Column:
    """Check whether the line contains an odd number of double quotes."""
    line = identifier(line)
    return F.expr(
        f"""(octet_length({line}) - octet_length(replace({line}, '"'))) % 2 = 1"""
    )
