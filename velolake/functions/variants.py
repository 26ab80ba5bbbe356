"""Inspecting parsed JSON held as Spark ``VARIANT`` values.

Validation and cleaning need the raw JSON type of every value: ``from_json``
would coerce a number to a string and cannot tell JSON ``null`` from an
absent key, while a Variant keeps both apart. An absent key gives SQL NULL;
JSON ``null`` gives a Variant null.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

OBJECT, ARRAY, STRING, NUMBER, BOOLEAN, NULL = (
    "object",
    "array",
    "string",
    "number",
    "boolean",
    "null",
)

# Spark's name of a Variant's type, and the kind it is; all others are numbers.
_KIND_OF_TYPE = ("OBJECT", OBJECT, "ARRAY", ARRAY, "STRING", STRING, "BOOLEAN", BOOLEAN, "VOID", NULL)


# Closing element appended after the body, drawn anew by every process, so
# that no body can be built to fake the end of the document.
_END_MARK = uuid.uuid4().hex


def _wrapped(body: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), body, F.lit(',"' + _END_MARK + '"]')))


def _document_of(wrapped: Column) -> Column:
    items = F.try_variant_get(wrapped, "$", "array<variant>")
    ends_right = F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_END_MARK)
    return F.when((F.array_size(items) == 2) & ends_right, F.try_variant_get(wrapped, "$[0]", "variant"))


def with_document(df, body: str = "body", name: str = "doc"):
    """Add the document that column ``body`` holds as ``name``; NULL when it is not exactly one.

    Spark's parser stops after the first complete value, so ``{"a": 1} junk``
    would parse. The body is therefore parsed as the first element of
    ``[<body>, "<end mark>"]``. Trailing text then breaks the syntax, a second
    document or a stray ``]`` changes the element count or the last element,
    and only text holding exactly one document yields two elements ending in
    the mark. Duplicate keys and bare ``NaN`` are rejected by the parser.

    The wrapped text is parsed into one materialised column first; the
    document and its checks then read that column.
    """
    staged = materialize(df, _wrapped_doc=_wrapped(F.col(body)))
    return materialize(staged, **{name: _document_of(F.col("_wrapped_doc"))}).drop("_wrapped_doc")


def materialize(df, **columns):
    """Add computed columns that later filters cannot copy.

    Spark pushes a filter on a computed column below the projection that
    computes it, substituting the whole expression into the filter (and a
    filter is inferred from every ``explode``), so an expensive value such
    as a parsed document or its contract verdict would be evaluated twice.
    Producing the values from a one-row generator makes them generator
    outputs, which no predicate can be pushed beneath; the cost is one
    small array per row.
    """
    row = F.struct(*[c.alias(name) for name, c in columns.items()])
    return df.select("*", F.inline_outer(F.array(row)))


def get(v: Column, path: str, type_: str | None = None) -> Column:
    """The value at a JSONPath below ``v``; NULL when absent or not castable."""
    return F.try_variant_get(v, path, type_ or "variant")


def is_object(v: Column) -> Column:
    """True for a JSON object; a cast to an empty struct only checks the header."""
    return F.coalesce(get(v, "$", "struct<>").isNotNull(), F.lit(False))


def as_array(v: Column) -> Column:
    """The elements of a JSON array as ``ARRAY<VARIANT>``; NULL otherwise."""
    return get(v, "$", "array<variant>")


def json_kind(v: Column) -> Column:
    """JSON type of a value: object, array, string, number, boolean or null.

    SQL NULL (an absent key) stays NULL. Meant for leaves and small objects:
    the type name is derived from the value's schema, which walks the value.
    A lookup reads the schema once, where a chain of conditions would repeat it.
    """
    type_name = F.regexp_extract(F.schema_of_variant(v), "^[A-Z]+", 0)
    return F.when(v.isNotNull(), F.coalesce(F.try_element_at(F.create_map(*map(F.lit, _KIND_OF_TYPE)), type_name), F.lit(NUMBER)))


def is_absent_or_null(v: Column) -> Column:
    """True for an absent key or JSON null."""
    return v.isNull() | F.is_variant_null(v)


def string_value(v: Column) -> Column:
    """The text of a JSON string; NULL for every other type."""
    return F.when(json_kind(v) == STRING, get(v, "$", "string"))


def number_value(v: Column) -> Column:
    """A JSON number as DOUBLE; NULL for every other type."""
    return F.when(json_kind(v) == NUMBER, get(v, "$", "double"))


def json_text(v: Column) -> Column:
    """A value rendered as JSON text; NULL when absent."""
    return F.when(v.isNotNull(), F.to_json(v))
