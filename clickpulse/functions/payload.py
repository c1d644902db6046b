"""Strict access to the JSON payload of a message.

Payloads are decoded with Spark's variant JSON parser, which runs inside the
JVM, keeps JSON types (so ``"7"`` and ``7`` stay distinguishable) and, with
``spark.sql.variant.allowDuplicateKeys`` on, lets the last of a repeated
member win.  The parser alone ignores text after the first value, so the
payload is parsed inside a two-element array closed by a hash of the text: the
text is one JSON value exactly when the array has the payload at index 0 and
the hash at index 1 and nothing else.  No text can hold its own hash, so none
can close the array early.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The five payload members every event carries, in the order they are checked.
MEMBERS = ("course_id", "user_id", "session_id", "event_type", "event_time")

DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def enable_last_member_wins(spark: SparkSession) -> None:
    """Make the JSON parser keep the last value of a repeated member.

    The setting is read when a plan is built, so call this before building
    any plan that parses payloads.
    """
    if spark.conf.get(DUPLICATE_KEYS_CONF, "false") != "true":
        spark.conf.set(DUPLICATE_KEYS_CONF, "true")


def utf8_text(binary: Column | str) -> Column:
    """Bytes read as UTF-8, each malformed sequence replaced by U+FFFD; null stays null."""
    col = F.col(binary) if isinstance(binary, str) else binary
    return F.make_valid_utf8(col.cast("string"))


def parse_wrapped(text: Column) -> Column:
    """The payload parsed inside the hash-closed array (VARIANT, null if not JSON)."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit('\n,"'), F.sha2(text, 256), F.lit('"]')))


def members_struct(wrapped: Column, text: Column, members=MEMBERS) -> Column:
    """The named members of a :func:`parse_wrapped` payload as a struct of VARIANTs.

    Null unless the text is exactly one JSON object with only JSON white space
    around it; an absent member is a null field, a JSON null is a variant null.
    """
    fields = ", ".join(f"{name}: variant" for name in members)
    obj = F.try_variant_get(wrapped, "$[0]", f"struct<{fields}>")
    single = (F.try_variant_get(wrapped, "$[1]", "string") == F.sha2(text, 256)) & F.try_variant_get(
        wrapped, "$[2]", "variant"
    ).isNull()
    return F.when(single, obj)


def variant_kind(value: Column) -> Column:
    """'absent' (SQL null), 'string' or 'other' (number, bool, null, object, array)."""
    return (
        F.when(value.isNull(), F.lit("absent"))
        .when(F.schema_of_variant(value) == "STRING", F.lit("string"))
        .otherwise(F.lit("other"))
    )


def variant_string(value: Column, kind: Column) -> Column:
    """The unescaped string of a variant whose kind is 'string', else null."""
    return F.when(kind == "string", F.try_variant_get(value, "$", "string"))
