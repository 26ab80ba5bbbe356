"""What a feed really sends: types, counts and ranges of every path in its documents.

The documents are walked level by level inside one stage: a generator puts
each object's values and each array's items in the place of the object or
array, which itself stays as an empty one. Only counts and ranges per path
are shuffled, so large documents and long arrays cost no more than reading them.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velolake.functions import variants as V
from velolake.operators.contract import Field

_KINDS = (V.ARRAY, V.BOOLEAN, V.NULL, V.NUMBER, V.OBJECT, V.STRING)
_VALUE = "struct<path:string,value:variant,inside:boolean>"


def path_profile(parsed: DataFrame, levels: int = 8) -> DataFrame:
    """Per path of the parsed ``doc``: ``occurrences``, ``types``, ranges, ``objects``, and whether values are ``unread``.

    A path is written as ``$.network.stations[*].id``, where ``[*]`` stands for every item.
    Values lie ``levels`` deep at most; where a path is ``unread``, deeper ones exist and more levels are needed.
    """
    values = parsed.where(F.col("doc").isNotNull()).select(F.lit("$").alias("path"), F.col("doc").alias("value"), F.lit(True).alias("inside"))
    for _ in range(levels):
        values = _one_level_down(values)
    kind, value = V.json_kind(F.col("value")), F.col("value")
    facts = V.materialize(values, kind=kind).select(
        "path",
        "kind",
        F.when(F.col("kind") == V.NUMBER, V.get(value, "$", "double")).alias("number"),
        F.when(F.col("kind") == V.STRING, F.char_length(V.get(value, "$", "string"))).cast("bigint").alias("length"),
        (F.col("inside") & F.col("kind").isin(V.OBJECT, V.ARRAY)).alias("unread"),
    )
    counts = [F.count_if(F.col("kind") == k).alias(k) for k in _KINDS]
    found = facts.groupBy("path").agg(
        F.count("*").alias("occurrences"),
        *counts,
        F.min("number").alias("min_number"),
        F.max("number").alias("max_number"),
        F.min("length").alias("min_length"),
        F.max("length").alias("max_length"),
        F.max("unread").alias("unread"),
    )
    types = F.array_compact(F.array(*(F.when(F.col(k) > 0, F.lit(k)) for k in _KINDS)))
    return found.select(
        "path", "occurrences", types.alias("types"), "min_number", "max_number", "min_length", "max_length", F.col(V.OBJECT).alias("objects"), "unread"
    )


def _one_level_down(values: DataFrame) -> DataFrame:
    """The values with those inside objects and arrays that no earlier level has opened."""
    value, path = F.col("value"), F.col("path")
    opened = V.materialize(
        values,
        fields=F.when(F.col("inside"), V.get(value, "$", "map<string,variant>")),
        elements=F.when(F.col("inside"), V.as_array(value)),
    )

    def entry(at: Column, of: Column, inside: bool) -> Column:
        return F.struct(at.alias("path"), of.alias("value"), F.lit(inside).alias("inside"))

    hollow = F.when(F.col("fields").isNotNull(), F.parse_json(F.lit("{}"))).when(F.col("elements").isNotNull(), F.parse_json(F.lit("[]"))).otherwise(value)
    below = F.coalesce(
        F.transform(F.map_entries("fields"), lambda e: entry(F.concat(path, F.lit("."), e["key"]), e["value"], True)),
        F.transform("elements", lambda e: entry(F.concat(path, F.lit("[*]")), e, True)),
        F.array().cast(f"array<{_VALUE}>"),
    )
    return opened.select(F.inline(F.concat(F.array(entry(path, hollow, False)), below)))


def listed_paths(spec: Field, path: str = "$", parent: str | None = None) -> Iterator[tuple[str, bool, str | None]]:
    """Every path that a contract has rules for, whether its key may be left out, and the object it lies in."""
    yield path, parent is not None and not spec.required, parent
    for field in spec.fields:
        yield from listed_paths(field, f"{path}.{field.name}", path)
    if spec.items is not None:
        yield from listed_paths(spec.items, f"{path}[*]")


def contract_profile(profile: DataFrame, violations: DataFrame, contract: Field) -> DataFrame:
    """Sets a :func:`path_profile` beside a contract and the violations (``path``) of the same documents.

    ``mismatch`` says where the contract does not fit what is sent: ``unlisted`` paths have no rule,
    ``violated`` ones have rules that some values break, and ``always_sent`` ones are optional although no
    object goes without them.
    """
    any_index = F.regexp_replace("path", r"\[\d+\]", "[*]")
    broken = violations.groupBy(any_index.alias("path")).agg(F.count("*").alias("violations"))
    rules = {path: parent if optional else None for path, optional, parent in listed_paths(contract)}
    listed = F.col("path").isin(*rules)
    parent = F.create_map(*(F.lit(x) for path, above in rules.items() if above for x in (path, above)))[F.col("path")]

    both = profile.drop("unread").join(broken, "path", "full").withColumn("parent", parent)
    above = profile.select(F.col("path").alias("parent"), F.col("objects").alias("parents"))
    violated = F.coalesce("violations", F.lit(0))
    mismatch = F.when(~listed, "unlisted").when(violated > 0, "violated").when(F.col("occurrences") == F.col("parents"), "always_sent")
    return both.join(above, "parent", "left").select(
        "path",
        F.coalesce("occurrences", F.lit(0)).alias("occurrences"),
        F.coalesce("types", F.array().cast("array<string>")).alias("types"),
        "min_number",
        "max_number",
        "min_length",
        "max_length",
        violated.alias("violations"),
        mismatch.alias("mismatch"),
    )
