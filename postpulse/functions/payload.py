"""Raw feed records: byte decoding, JSON envelope parsing and field access.

A record's value is one JSON document of the form
``{"data": {"id", "text", "author_id", "created_at", "source"?, "geo"?,
"entities"?}, "matching_rules": [{"id", "tag"}]}``.  It is parsed once into a
VARIANT with ``try_parse_json``, which is strict (invalid escapes such as a
Python-style ``\\x`` sequence, raw control characters or cut-off documents
give null), and every field is read from that single parse.

The parser stops at the end of the first value.  The text is therefore parsed
as the first element of an array whose second element is a mark, which is only
found there if nothing else follows the value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Post fields lifted out of the ``data`` envelope, in output order.
POST_FIELDS = ("id", "text", "author_id", "created_at")

# Reasons a non-empty record yields no post.
MALFORMED_JSON = "malformed_json"
MISSING_TEXT = "missing_text"

END_MARK = "end of record"

# White space as Python's str.strip() sees it: Unicode White_Space plus the
# ASCII information separators 0x1c-0x1f.
WS_CLASS = r"[\s\x{1c}-\x{1f}]"


def decode_utf8(value: Column) -> Column:
    """Bytes to text; each invalid UTF-8 sequence becomes U+FFFD; null stays null."""
    return F.make_valid_utf8(value.cast("string"))


def strip_ws(text: Column) -> Column:
    """Remove leading and trailing white space (tabs and carriage returns included)."""
    return F.regexp_replace(text, rf"(?U)^{WS_CLASS}+|{WS_CLASS}+$", "")


def collapse_ws(text: Column) -> Column:
    """Every run of white space made one space, leading and trailing removed."""
    return F.trim(F.regexp_replace(text, rf"(?U){WS_CLASS}+", " "))


def is_blank(text: Column) -> Column:
    """True when the text is empty or only white space."""
    return text.rlike(rf"(?U)^{WS_CLASS}*$")


def parse_marked(text: Column) -> Column:
    """``[text, mark]`` parsed to VARIANT; null when that is not valid JSON."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END_MARK}"]')))


def unmarked(parsed: Column) -> Column:
    """The value that ``parse_marked`` read, or null when more text follows it."""
    alone = F.try_variant_get(parsed, "$[1]", "string") == END_MARK
    return F.when(alone, F.variant_get(parsed, "$[0]", "variant"))


def field(payload: Column, path: str, type_: str = "string") -> Column:
    """Read ``path`` (JSONPath such as ``$.data.id``) as ``type_``.

    A JSON string yields its content; any other JSON value read as string
    yields its JSON text (the number 5 gives '5'); a missing member or a value
    that cannot be read as ``type_`` yields null.
    """
    return F.try_variant_get(payload, path, type_)


def data_field(payload: Column, name: str) -> Column:
    return field(payload, f"$.data.{name}")


def data_is_non_object(payload: Column) -> Column:
    """True when ``data`` is present and non-null but not a JSON object."""
    data = F.variant_get(payload, "$.data", "variant")
    return (
        data.isNotNull()
        & ~F.is_variant_null(data)
        & ~F.schema_of_variant(data).startswith("OBJECT")
    )


def reject_reason(text: Column, payload: Column, post_text: Column) -> Column:
    """Why a non-empty record yields no post, or null when it does yield one."""
    return (
        F.when(payload.isNotNull() & post_text.isNotNull(), F.lit(None).cast("string"))
        .when(is_blank(text), F.lit(MISSING_TEXT))
        .when(payload.isNull(), F.lit(MALFORMED_JSON))
        .when(data_is_non_object(payload), F.lit(MALFORMED_JSON))
        .otherwise(F.lit(MISSING_TEXT))
    )


def hashtag_tags(payload: Column) -> Column:
    """``data.entities.hashtags[].tag`` in payload order; null when the list is absent."""
    return field(payload, "$.data.entities.hashtags", "array<struct<tag:string>>").getField("tag")


def url_targets(payload: Column) -> Column:
    """``data.entities.urls[].expanded_url`` in payload order; null when absent."""
    return field(payload, "$.data.entities.urls", "array<struct<expanded_url:string>>").getField(
        "expanded_url"
    )


def matching_rules(payload: Column) -> Column:
    """Top-level ``matching_rules`` as ``array<struct<id, tag>>`` (strings)."""
    return field(payload, "$.matching_rules", "array<struct<id:string,tag:string>>")
