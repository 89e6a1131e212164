"""Typed access to fields of parsed JSON posts.

Lines are parsed once into a ``VARIANT`` (``try_parse_json``); every field is
then read from the variant with a type check, because a plain typed read is
too lenient for post validation (it turns ``true`` into ``1`` and an object
into its JSON text) and cannot tell a JSON ``null`` from an absent key.

Rules for a required long field: a JSON integer (exact to 64 bits), a number
with a fraction (truncated toward zero) or a string holding only an optional
sign and digits.  Booleans, other strings, objects, arrays, null and absent
keys give ``NULL``.

Rules for a required string field: a JSON string, number or boolean (as its
text).  Null, absent keys, objects and arrays give ``NULL``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

# Variant type names that hold a JSON number.
_INTEGRAL_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]
_FLOATING_TYPES = ["DOUBLE", "FLOAT"]

# A string accepted as a long: optional sign, then digits only.
LONG_STRING_PATTERN = r"^[+-]?[0-9]+\z"


# The parser stops at the end of the first value and ignores what follows.
# Each line is therefore parsed as the first element of an array whose second
# element no line can know: with anything but one value, that isn't found.
_END_MARK = uuid.uuid4().hex


def parse_json(line: Column) -> Column:
    """Parse a JSON text into a variant array for :func:`only_value`; malformed text gives ``NULL``."""
    return F.try_parse_json(F.concat(F.lit("["), line, F.lit(f',"{_END_MARK}"]')))


def only_value(parsed: Column) -> Column:
    """The value of a text parsed by :func:`parse_json`, or ``NULL`` if it held more than one."""
    return F.when(F.try_variant_get(parsed, "$[1]", "string") == _END_MARK, F.try_variant_get(parsed, "$[0]", "variant"))


def json_node(v: Column, path: str) -> Column:
    """The sub-value at ``path`` as a variant; absent paths give ``NULL``.

    A JSON ``null`` stays a (non-``NULL``) variant null, so key presence can be
    tested with ``isNotNull``.
    """
    return F.try_variant_get(v, path, "variant")


def variant_type(node: Column) -> Column:
    """Type name of a variant value: ``BIGINT``, ``DECIMAL(p,s)``, ``STRING``, ``OBJECT<...>``, ``VOID``..."""
    return F.schema_of_variant(node)


def json_long(v: Column, path: str) -> Column:
    """Required long at ``path``, or ``NULL`` when missing or not convertible."""
    node = json_node(v, path)
    kind = variant_type(node)
    is_number = kind.isin(*_INTEGRAL_TYPES, *_FLOATING_TYPES) | kind.startswith("DECIMAL")
    text = F.try_variant_get(node, "$", "string")
    return (
        F.when(is_number, F.try_variant_get(node, "$", "bigint"))
        .when((kind == "STRING") & text.rlike(LONG_STRING_PATTERN), text.try_cast("bigint"))
    )


def json_string(v: Column, path: str) -> Column:
    """Required string at ``path``: strings, numbers and booleans as text, else ``NULL``."""
    node = json_node(v, path)
    kind = variant_type(node)
    is_scalar = (
        kind.isin("STRING", "BOOLEAN", *_INTEGRAL_TYPES, *_FLOATING_TYPES)
        | kind.startswith("DECIMAL")
    )
    return F.when(is_scalar, F.try_variant_get(node, "$", "string"))


def json_has_key(v: Column, path: str) -> Column:
    """True when the key at ``path`` exists, even with a ``null`` value."""
    return json_node(v, path).isNotNull()


def json_field(v: Column, path: str, type_name: str) -> Column:
    """Typed read of a nested path; ``type_name`` is ``long`` or ``string``."""
    if type_name in ("long", "bigint"):
        return json_long(v, path)
    if type_name == "string":
        return json_string(v, path)
    raise ValueError(f"unsupported JSON field type {type_name!r}")


def retweet_fields(v: Column) -> tuple[Column, Column, Column]:
    """``(is_retweet, retweeted_user_id, retweeted_tweet_id)`` of a parsed post.

    ``is_retweet`` is true when the key ``retweeted_status`` is present, even
    with value ``null``.  On a retweet both ids are required (``NULL`` when
    missing, which invalidates the row); on an original both are ``-1``.
    """
    is_retweet = json_has_key(v, "$.retweeted_status")
    user_id = F.when(is_retweet, json_long(v, "$.retweeted_status.user.id")).otherwise(F.lit(-1).cast("bigint"))
    tweet_id = F.when(is_retweet, json_long(v, "$.retweeted_status.id")).otherwise(F.lit(-1).cast("bigint"))
    return is_retweet, user_id, tweet_id
