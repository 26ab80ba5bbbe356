"""The feed data contract, evaluated as column expressions over many documents.

A contract is a tree of :class:`Field` specs (JSON type, required keys,
bounds, length, pattern, array size, alternatives). :func:`with_violations`
compiles it into three projections per document (node values, node types,
rules) that list *every* violated rule with the JSONPath of the offending
value, so a batch of documents is checked in one stage and rejected
documents can be quarantined with all of their reasons. Station elements
are checked with chained ``transform`` passes over structs.

Semantics: a value rule applies only when the value is present and of its
type; nothing below an absent or wrongly typed object or array is checked; an
array element of the wrong type is reported at its own path. Patterns are
searches (not full matches) where ``$`` also matches before one final
``\\n``, as in Python's ``re`` module; the ``(?d)`` flag gives Java regexes
that behaviour. Formats are not enforced by the contract itself; see
:func:`format_violations`.
"""

from __future__ import annotations

import functools
from collections.abc import Callable
from dataclasses import dataclass
from typing import Optional

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velolake.functions import variants as V

MALFORMED = "malformed"
REQUIRED = "required"
TYPE = "type"
MINIMUM = "minimum"
MAXIMUM = "maximum"
MIN_LENGTH = "min_length"
PATTERN = "pattern"
MIN_ITEMS = "min_items"
ANY_OF = "any_of"

VIOLATION_TYPE = "array<struct<path:string,rule:string>>"


@dataclass(frozen=True)
class Field:
    """One JSON value's rules; ``fields`` for objects, ``items`` for arrays."""

    name: str = ""
    json_type: Optional[str] = None
    required: bool = False
    minimum: Optional[float] = None
    maximum: Optional[float] = None
    min_length: Optional[int] = None
    pattern: Optional[str] = None
    min_items: Optional[int] = None
    fields: tuple = ()
    items: Optional["Field"] = None
    any_of: tuple = ()


@dataclass(frozen=True)
class FeedContract:
    """The station feed contract.

    The network's id and name patterns are given per deployment; the other
    rules default to the feed's: a New York city, country ``US``, and a
    coordinate box of latitude 40.4 to 40.9 and longitude -74.3 to -73.7.
    """

    network_id_pattern: str
    network_name_pattern: str
    city_pattern: str = "^New York(,? ?NY)?$"
    country_pattern: str = "^US$"
    latitude_range: tuple = (40.4, 40.9)
    longitude_range: tuple = (-74.3, -73.7)
    # Floor of extra.last_updated (epoch seconds) and of a numeric uid.
    last_updated_minimum: float = 1_000_000_000
    uid_minimum: float = 1
    # A uid string is a 36-character lower-case id or digits only.
    uid_patterns: tuple = ("^[a-f0-9\\-]{36}$", "^[0-9]+$")

    def _coordinates(self, required: bool) -> tuple:
        lat_lo, lat_hi = self.latitude_range
        lon_lo, lon_hi = self.longitude_range
        return (
            Field("latitude", V.NUMBER, required, minimum=lat_lo, maximum=lat_hi),
            Field("longitude", V.NUMBER, required, minimum=lon_lo, maximum=lon_hi),
        )

    def station_extra(self) -> Field:
        uid = Field(
            "uid",
            required=True,
            any_of=(Field(json_type=V.NUMBER, minimum=self.uid_minimum),)
            + tuple(Field(json_type=V.STRING, pattern=p) for p in self.uid_patterns),
        )
        return Field(
            "extra",
            V.OBJECT,
            fields=(
                Field("ebikes", V.NUMBER, True, minimum=0),
                Field("has_ebikes", V.BOOLEAN, True),
                Field("last_updated", V.NUMBER, True, minimum=self.last_updated_minimum),
                uid,
            ),
        )

    def station(self) -> Field:
        return Field(
            json_type=V.OBJECT,
            fields=(
                Field("empty_slots", V.NUMBER, True, minimum=0),
                self.station_extra(),
                Field("free_bikes", V.NUMBER, True, minimum=0),
                Field("id", V.STRING, True, min_length=1),
                *self._coordinates(True),
                Field("name", V.STRING, True, min_length=1),
                Field("timestamp", V.STRING),
            ),
        )

    def document(self) -> Field:
        location = Field(
            "location",
            V.OBJECT,
            True,
            fields=(
                Field("city", V.STRING, True, pattern=self.city_pattern),
                Field("country", V.STRING, True, pattern=self.country_pattern),
                *self._coordinates(True),
            ),
        )
        network = Field(
            "network",
            V.OBJECT,
            True,
            fields=(
                Field("company", V.ARRAY, True, min_items=1, items=Field(json_type=V.STRING)),
                Field("href", V.STRING, True),
                Field("id", V.STRING, True, pattern=self.network_id_pattern),
                location,
                Field("name", V.STRING, True, pattern=self.network_name_pattern),
                Field("stations", V.ARRAY, True, min_items=1, items=self.station()),
            ),
        )
        return Field(json_type=V.OBJECT, fields=(network,))


def _violation(path: Column, rule: str) -> Column:
    return F.struct(path.alias("path"), F.lit(rule).alias("rule"))


def _none() -> Column:
    return F.array().cast(VIOLATION_TYPE)


def _search(text: Column, pattern: str) -> Column:
    return text.rlike("(?d)" + pattern)


@dataclass(frozen=True)
class _Node:
    """A value below a scope root, reached without crossing an array."""

    key: str
    rel: str
    spec: Field
    parents: tuple


def _nodes(spec: Field, key: str = "r", rel: str = "", parents: tuple = ()) -> list:
    """The scope root and every object field below it, parents first."""
    node = _Node(key, rel, spec, parents)
    out = [node]
    if spec.json_type == V.OBJECT:
        for f in spec.fields:
            out += _nodes(f, f"{key}_{f.name}", f"{rel}.{f.name}", parents + (key,))
    return out


def _value_exprs(scope: Column, nodes: list) -> list:
    """Stage 1: each node's value, looked up once from the scope root."""
    return [(scope if not n.rel else V.get(scope, "$" + n.rel)).alias("v_" + n.key) for n in nodes]


def _type_exprs(get, nodes: list) -> list:
    """Stage 2: per node, whether it has its declared type (and helpers)."""
    out = []
    for n in nodes:
        v = get("v_" + n.key)
        if n.spec.json_type == V.OBJECT:
            out.append(V.is_object(v).alias("ok_" + n.key))
        elif n.spec.json_type == V.ARRAY:
            out.append(V.as_array(v).alias("a_" + n.key))
        else:
            out.append(V.json_kind(v).alias("k_" + n.key))
    return out


def _leaf_failures(v: Column, spec: Field) -> list:
    """(condition that holds when a rule fails, rule) for a typed leaf."""
    failures = []
    if spec.json_type == V.NUMBER:
        number = V.get(v, "$", "double")
        if spec.minimum is not None:
            failures.append((number < F.lit(spec.minimum), MINIMUM))
        if spec.maximum is not None:
            failures.append((number > F.lit(spec.maximum), MAXIMUM))
    if spec.json_type == V.STRING:
        text = V.get(v, "$", "string")
        if spec.min_length is not None:
            failures.append((F.length(text) < spec.min_length, MIN_LENGTH))
        if spec.pattern is not None:
            failures.append((~_search(text, spec.pattern), PATTERN))
    return failures


def _type_ok(get, n: _Node) -> Column:
    if n.spec.json_type == V.OBJECT:
        return get("ok_" + n.key)
    if n.spec.json_type == V.ARRAY:
        return get("a_" + n.key).isNotNull()
    return get("k_" + n.key) == n.spec.json_type


def _check_exprs(get, nodes: list, base_path: Column, items_of) -> list:
    """Stage 3: violation arrays of all nodes of one scope.

    ``get(name)`` reads a stage-1/2 column; ``items_of(node, array, path)``
    returns the violations of an array node's elements.
    """
    singles, arrays = [], []
    for n in nodes:
        v = get("v_" + n.key)
        path = F.concat(base_path, F.lit(n.rel)) if n.rel else base_path
        gate = F.lit(True)
        for p in n.parents:
            gate = gate & get("ok_" + p)
        present = gate & v.isNotNull()
        if n.spec.required:
            singles.append(F.when(gate & v.isNull(), _violation(path, REQUIRED)))
        if n.spec.any_of:
            kind = get("k_" + n.key)
            holds = F.lit(False)
            for alt in n.spec.any_of:
                alt_ok = kind == alt.json_type
                for failed, _ in _leaf_failures(v, alt):
                    alt_ok = alt_ok & ~failed
                holds = holds | alt_ok
            singles.append(F.when(present & ~holds, _violation(path, ANY_OF)))
            continue
        ok = _type_ok(get, n)
        singles.append(F.when(present & ~ok, _violation(path, TYPE)))
        typed = present & ok
        for failed, rule in _leaf_failures(v, n.spec):
            singles.append(F.when(typed & failed, _violation(path, rule)))
        if n.spec.json_type == V.ARRAY:
            arr = get("a_" + n.key)
            if n.spec.min_items is not None:
                singles.append(F.when(typed & (F.array_size(arr) < n.spec.min_items), _violation(path, MIN_ITEMS)))
            if n.spec.items is not None:
                arrays.append(F.when(typed, items_of(n, arr, path)).otherwise(_none()))
    parts = [F.array_compact(F.array(*singles)).cast(VIOLATION_TYPE)] + arrays
    return parts


def _element_path(path: Column, i: Column) -> Column:
    return F.concat(path, F.lit("["), i.cast("string"), F.lit("]"))


def _items(node: _Node, arr: Column, path: Column) -> Column:
    """Violations of every element of an array, each at its own path.

    Object elements are checked in three chained ``transform`` passes over
    structs (values, then types, then rules), so every lookup happens once
    per element.
    """
    item = node.spec.items
    if item.json_type != V.OBJECT:
        return F.array_compact(
            F.transform(
                arr,
                lambda e, i: F.when(
                    V.json_kind(e) != item.json_type, _violation(_element_path(path, i), TYPE)
                ),
            )
        ).cast(VIOLATION_TYPE)
    nodes = _nodes(item)
    values = F.transform(arr, lambda e, i: F.struct(i.alias("i"), *_value_exprs(e, nodes)))

    def with_types(s):
        fields = [s[f].alias(f) for f in ["i"] + ["v_" + n.key for n in nodes]]
        return F.struct(*fields, *_type_exprs(lambda c: s[c], nodes))

    typed = F.transform(values, with_types)

    def checks(s):
        parts = _check_exprs(lambda c: s[c], nodes, _element_path(path, s["i"]), _items)
        return F.concat(*parts) if len(parts) > 1 else parts[0]

    return F.flatten(F.transform(typed, checks))


@functools.lru_cache(maxsize=16)
def _compiled(contract: FeedContract, doc: str, jvm_id: int) -> tuple:
    """The contract's three projections over column ``doc``.

    Building the expression tree takes thousands of calls into the JVM, so
    it is done once per contract; the columns name their inputs only and
    can be reused by any DataFrame with a ``doc`` column.
    """
    nodes = _nodes(contract.document())
    values = _value_exprs(F.col(doc), nodes)
    types = _type_exprs(F.col, nodes)
    parts = _check_exprs(F.col, nodes, F.lit("$"), _items)
    found = F.concat(*parts) if len(parts) > 1 else parts[0]
    malformed = F.array(_violation(F.lit("$"), MALFORMED)).cast(VIOLATION_TYPE)
    verdict = F.when(F.col(doc).isNull(), malformed).otherwise(found)
    return values, types, verdict


def with_violations(parsed: DataFrame, contract: FeedContract, doc: str = "doc") -> DataFrame:
    """Add ``violations`` (``array<struct<path, rule>>``) for a parsed ``doc``.

    Evaluated in three projections (node values, node types, rules) so each
    JSON lookup happens once per document; a NULL ``doc`` (text that is not
    one JSON document) gives a single ``malformed``.
    """
    jvm = parsed.sparkSession.sparkContext._jvm
    values, types, verdict = _compiled(contract, doc, id(jvm))
    cols = parsed.columns
    stage1 = parsed.select(*cols, *values)
    stage2 = stage1.select("*", *types)
    return V.materialize(stage2, violations=verdict).select(*cols, "violations")


def with_verdict(docs: DataFrame, contract: FeedContract, body: str = "body") -> DataFrame:
    """Add ``doc`` (parsed Variant), ``violations`` and ``accepted``."""
    parsed = V.with_document(docs, body)
    checked = with_violations(parsed, contract)
    return checked.withColumn("accepted", F.size("violations") == 0)


def contract_violations(docs: DataFrame, contract: FeedContract, keep=()) -> DataFrame:
    """One row per (document row, path, rule) violated; repeats repeat.

    ``keep`` names extra input columns to carry along.
    """
    checked = with_verdict(docs, contract)
    base = ["source", "snapshot_name", "fetched_at", *keep]
    return checked.select(*base, F.explode("violations").alias("v")).select(
        *base, "v.path", "v.rule"
    )


def quarantine_rows(checked: DataFrame) -> DataFrame:
    """Rejected rows of :func:`with_verdict` output, with their reasons."""
    return checked.filter(~F.col("accepted")).select(
        "source",
        "snapshot_name",
        "fetched_at",
        "body",
        F.size("violations").cast("bigint").alias("violation_count"),
        F.array_sort(F.array_distinct(F.transform("violations", lambda v: v["rule"]))).alias(
            "rules"
        ),
    )


def violation_summary(docs: DataFrame, contract: FeedContract) -> DataFrame:
    """Violations and distinct rejected documents per source, fetch date and rule.

    A document is identified by its name, landing time and body; the body
    enters the count as its SHA-256 so that no large text is shuffled.
    """
    hashed = docs.withColumn("body_hash", F.sha2("body", 256))
    violation_rows = contract_violations(hashed, contract, keep=("body_hash",))
    return violation_rows.groupBy(
        "source", F.to_date("fetched_at").alias("fetch_date"), "rule"
    ).agg(
        F.count(F.lit(1)).alias("violations"),
        F.count_distinct("snapshot_name", "fetched_at", "body_hash").alias("documents"),
    )


# RFC 3339 date-time: full date, 'T' or space, time with seconds (60 in a leap
# second), optional fraction, then 'Z' or an offset.
RFC3339_DATE_TIME = (
    r"^\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:([0-5]\d|60)(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)\z"
)
# An absolute URI starts with a scheme such as 'https:'.
URI_SCHEME = r"^[A-Za-z][A-Za-z0-9+.\-]*:"


def format_violations(docs: DataFrame) -> DataFrame:
    """Opt-in format checks: station times that are not RFC 3339 date-times
    and network links without a URI scheme. Documents need only parse."""
    from velolake.operators.stations import parsed_documents

    def finding(path: Column, rule: str, v: Column, holds: Callable[[Column], Column]) -> Column:
        text = V.string_value(v)
        return F.when(text.isNotNull() & ~holds(text), F.struct(path.alias("path"), F.lit(rule).alias("rule"), text.alias("value")))

    def is_date_time(text: Column) -> Column:
        return text.rlike(RFC3339_DATE_TIME) & text.substr(1, 10).try_cast("date").isNotNull()

    def time_finding(st: Column, position: Column) -> Column:
        path = F.concat(F.lit("$.network.stations["), position.cast("string"), F.lit("].timestamp"))
        return finding(path, "date-time", V.get(st, "$.timestamp"), is_date_time)

    doc = F.col("doc")
    times = F.transform(V.as_array(V.get(doc, "$.network.stations")), time_finding)
    links = F.array(finding(F.lit("$.network.href"), "uri", V.get(doc, "$.network.href"), lambda text: text.rlike(URI_SCHEME)))
    found = F.array_compact(F.flatten(F.array_compact(F.array(times, links))))
    return V.materialize(parsed_documents(docs), found=found).select("source", "snapshot_name", "fetched_at", F.inline("found"))
