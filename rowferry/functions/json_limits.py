"""Truncate the rare JSON documents that exceed Spark's limits. Ordinary documents only incur a length check."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    struct,
    substr,
    when,
)

# Spark traverses variants recursively, so much deeper nesting overflows the stack and kills the executor.
MAX_DEPTH = 500

# The parser rejects longer field names, and the limit is not configurable.
_MAX_FIELD_NAME_LENGTH = 50_000
_TRUNCATED_NAME_LENGTH = 10_000

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_CHARACTER = r'(?:[^"\\\x00-\x1F]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'
_TOKEN = rf'(?s)[\[\]{{}}]|(?:{_STRING}|[^"\[\]{{}}]++)++|".*'


def truncate_field_names(text: Column) -> Column:
    """Truncate oversized field names in a JSON string. Names this long are never valid column names."""
    pattern = rf'("{_CHARACTER}{{{_TRUNCATED_NAME_LENGTH}}}+){_CHARACTER}*+("\s*+:)|({_STRING}|"(?s:.*))'
    return when(
        octet_length(text) > _MAX_FIELD_NAME_LENGTH,
        regexp_replace(text, pattern, "$1$2$3"),
    ).otherwise(text)


def may_exceed_max_depth(text: Column) -> Column:
    """Check whether a JSON string has enough brackets to be nested beyond ``MAX_DEPTH``."""
    return (octet_length(text) > 2 * MAX_DEPTH) & (
        regexp_count(text, lit(r"[\[{]")) > MAX_DEPTH
    )


def truncate_to_max_depth(text: Column) -> Column:
    """Empty the arrays and objects at ``MAX_DEPTH`` in a JSON string; null if its brackets are unbalanced."""

    def build_state(
        depth: Column, offset: Column, resume_offset: Column, output: Column
    ) -> Column:
        return struct(
            depth.alias("depth"),
            offset.alias("read"),
            resume_offset.alias("resumed"),
            output.alias("kept"),
        )

    def consume_token(acc: Column, token: Column) -> Column:
        depth = (
            acc.depth
            + token.isin("[", "{").cast("int")
            - token.isin("]", "}").cast("int")
        )
        offset = acc.read + length(token)
        enters_max_depth = (acc.depth < MAX_DEPTH) & (depth == MAX_DEPTH)
        exits_max_depth = (acc.depth == MAX_DEPTH) & (depth < MAX_DEPTH)
        output = when(enters_max_depth, append_segment(acc, offset)).otherwise(acc.kept)
        return when(
            depth >= 0,
            build_state(
                depth,
                offset,
                when(exits_max_depth, acc.read).otherwise(acc.resumed),
                output,
            ),
        )

    def append_segment(acc: Column, end_offset: Column) -> Column:
        return concat(acc.kept, substr(text, acc.resumed + 1, end_offset - acc.resumed))

    tokens = regexp_extract_all(text, lit(_TOKEN), 0)
    initial_state = build_state(lit(0), lit(0), lit(0), lit(""))
    return aggregate(
        tokens,
        initial_state,
        consume_token,
        lambda acc: when(acc.depth == 0, append_segment(acc, acc.read)),
    )
