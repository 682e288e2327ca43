"""Classify raw text lines as JSON, without leaving the JVM.

``try_parse_json`` reads the first JSON value of a string and ignores what
follows it.  A line is *exactly one* value when it also parses wrapped as
the only element of an array and wrapped as the value of an object: any
trailing text other than white space breaks at least one of the two
wrappings (``]`` closes the array early but not the object, ``}`` the
object but not the array, and anything else breaks both).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space around a line, beyond the four characters that JSON allows: control and Unicode spaces.
WHITE_SPACE = "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def stripped(line: Column) -> Column:
    """``line`` without the white space around it."""
    return F.btrim(line, F.lit(WHITE_SPACE))


def first_value(line: Column) -> Column:
    """Variant of the first JSON value in ``line`` (null if none)."""
    return F.try_parse_json(stripped(line))


def is_single_value(line: Column) -> Column:
    """True when ``line`` holds exactly one JSON value, padding allowed."""
    line = stripped(line)
    as_array = F.try_parse_json(F.concat(F.lit("["), line, F.lit("]")))
    as_object = F.try_parse_json(F.concat(F.lit('{"v":'), line, F.lit("}")))
    size = F.array_size(as_array.cast("array<variant>"))
    return F.coalesce((size == 1) & as_object.isNotNull(), F.lit(False))


def is_blank(line: Column) -> Column:
    return F.coalesce(stripped(line) == "", F.lit(True))


def value_kind(value: Column) -> Column:
    """Top-level JSON type of a variant: OBJECT, ARRAY, STRING, ... ."""
    return F.regexp_extract(F.schema_of_variant(value), r"^([A-Z]+)", 1)


def line_status(line: Column, wanted_kind: str, trailing_reason: str | None) -> Column:
    """``'ok'`` for a line holding one JSON value of ``wanted_kind``, else a reason.

    Reasons: ``blank``; ``trailing_reason`` (when given) for a complete value
    followed by other text; ``not_<kind>`` for one value of another type;
    ``not_json`` otherwise.
    """
    v = first_value(line)
    single = is_single_value(line)
    kind = value_kind(v)
    wrong = "not_" + ("string" if wanted_kind == "STRING" else wanted_kind.lower())
    status = (
        F.when(is_blank(line), F.lit("blank"))
        .when(v.isNull(), F.lit("not_json"))
        .when(~single, F.lit(trailing_reason or "not_json"))
        .when(kind != wanted_kind, F.lit(wrong))
        .otherwise(F.lit("ok"))
    )
    return status
