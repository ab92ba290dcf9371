"""Column expressions built only from Spark's own functions (they stay in whole-stage codegen)."""

from tidypanel.functions.expressions import (
    DECIMAL_PATTERN,
    plain_decimal,
    bind_by_name,
    is_decimal_text,
    map_codes,
    null_tokens,
    period_year,
    rescale,
    split_part,
    strict_number,
    string_prefix,
    sum_columns,
)

__all__ = [
    "DECIMAL_PATTERN",
    "plain_decimal",
    "bind_by_name",
    "is_decimal_text",
    "map_codes",
    "null_tokens",
    "period_year",
    "rescale",
    "split_part",
    "strict_number",
    "string_prefix",
    "sum_columns",
]
