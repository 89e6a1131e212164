"""Column expressions: JSON field access, tokenizing and result formatting."""

from postwave.functions.format import format_result, posts_to_json
from postwave.functions.json import (
    json_field,
    json_has_key,
    json_long,
    json_string,
    only_value,
    parse_json,
    retweet_fields,
)
from postwave.functions.text import bigram_count, tokenize

__all__ = [
    "bigram_count",
    "format_result",
    "json_field",
    "json_has_key",
    "json_long",
    "json_string",
    "only_value",
    "parse_json",
    "posts_to_json",
    "retweet_fields",
    "tokenize",
]
