"""Parsing of the event attribute JSON text.

App events carry a small JSON object as text. Devices write it with single
or double quotes, sometimes repeat a key, and sometimes cut it off. The
column expressions here turn that text into a ``map<string,string>`` on the
JVM side (no Python UDF), with two rules Spark's plain ``from_json`` does not
give on its own:

* the text must be exactly one JSON object: ``{..} junk`` or ``{..}{..}`` give
  a null map (the text is put into an array before a marker element, and the
  array must come back as one object and the marker);
* when a key repeats, its last value counts (``from_json`` keeps every
  entry, and a lookup would return the first one).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ATTRIBUTE_MAP_TYPE = "map<string,string>"

# Keys of the attribute object that attribution reads.
CAMPAIGN_KEY = "campaign_id"
CHANNEL_KEY = "channel_id"
PURCHASE_KEY = "purchase_id"


def _last_value_wins(m: Column) -> Column:
    """Rebuild a map so each key appears once, holding its last value."""
    keys = F.array_distinct(F.map_keys(m))
    entries = F.map_entries(m)
    last_values = F.transform(
        keys,
        lambda k: F.element_at(F.filter(entries, lambda e: e["key"] == k), -1)["value"],
    )
    return F.when(F.size(keys) == F.size(entries), m).otherwise(
        F.map_from_arrays(keys, last_values)
    )


# Never part of an attribute text, so only the element put after it has it.
_MARK = "<end of attributes>"


def _marked(text: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit(f',{{"{CAMPAIGN_KEY}":"{_MARK}"}}]'))


def _one_object(parsed: Column) -> Column:
    """Whether the array holds one object and then the marker, so nothing else was there."""
    marker = F.get(parsed, 1).getItem(CAMPAIGN_KEY)
    return (F.size(parsed) == 2) & F.get(parsed, 0).isNotNull() & marker.eqNullSafe(F.lit(_MARK))


# Everything up to a bare number, quoted strings passed over whole, and the number.
_BARE_NUMBER = (
    r"""\G((?:[^"'0-9-]|"(?:[^"\\]|\\.)*+"|'(?:[^'\\]|\\.)*+')*+)"""
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*[,}\]])"
)
_STRICT = {"allowNonNumericNumbers": "false"}


def _parsed(text: Column, kind: str, joined: Callable[[Column, Column], Column]) -> Column:
    """The marked text as an array of ``kind``, with bare numbers as they are written.

    The parser would write ``1.50`` as ``1.5``, so bare numbers are put in quotes
    first. Nested values are JSON text, in which numbers have no quotes; texts
    that may hold some are parsed both ways, and ``joined`` makes one element
    of the two.
    """
    plain = F.from_json(_marked(text), f"array<{kind}>", _STRICT)
    quoted = F.from_json(_marked(F.regexp_replace(text, _BARE_NUMBER, '$1"$2"')), f"array<{kind}>", _STRICT)
    may_nest = text.rlike(r"[\[{][^\[{]*[\[{]")
    return (
        F.when(~text.rlike(r":\s*-?[0-9]"), plain)
        .when(~may_nest, quoted)
        .otherwise(F.zip_with(quoted, plain, joined))
    )


def _nested_from(quoted: Column, plain: Column) -> Column:
    """The value from the parse without quotes if it is nested; strings are the same in both."""
    return F.when(plain.rlike(r"^[\[{]"), plain).otherwise(quoted)


def parse_attributes(text: Column | str) -> Column:
    """JSON object text to ``map<string,string>``; null unless exactly one object.

    Keys and strings may use single or double quotes; numbers and booleans
    become text, JSON null a null value, nested values their JSON text. The
    parse result is bound once through a one-element ``transform``, so the
    JSON is parsed once per row however often the result is inspected.
    """
    if isinstance(text, str):
        text = F.col(text)
    def joined(quoted: Column, plain: Column) -> Column:
        values = [_last_value_wins(m) for m in (quoted, plain)]
        return F.map_zip_with(*values, lambda _, a, b: _nested_from(a, b))

    wrapped = _parsed(text, ATTRIBUTE_MAP_TYPE, joined)

    def finish(w: Column) -> Column:
        single = F.get(w, 0)
        return F.when(_one_object(w), _last_value_wins(single))

    return F.get(F.transform(F.array(wrapped), finish), 0)


def attribute(parsed: Column, key: str) -> Column:
    """Value of ``key`` in a parsed attribute map or key struct; null when absent."""
    return parsed.getItem(key)


def parse_attribution_keys(text: Column | str) -> Column:
    """The attribution keys of the attribute text, as one bracket-wrapped parse.

    Returns ``array<struct<campaign_id, channel_id, purchase_id>>``; the text
    is exactly one JSON object when the array has it and the marker (see
    ``keys_of``). Parsing into a struct reads only the three keys, keeps the
    last value of a repeated key, and needs no per-row map building, so it is
    much cheaper than ``parse_attributes`` when only these keys matter.
    """
    if isinstance(text, str):
        text = F.col(text)
    keys = (CAMPAIGN_KEY, CHANNEL_KEY, PURCHASE_KEY)

    def joined(quoted: Column, plain: Column) -> Column:
        return F.struct(*[_nested_from(quoted[key], plain[key]).alias(key) for key in keys])

    return _parsed(text, "struct<{}:string,{}:string,{}:string>".format(*keys), joined)


def keys_of(parsed_keys: Column) -> Column:
    """The key struct of ``parse_attribution_keys`` output; null unless one object."""
    return F.when(_one_object(parsed_keys), F.get(parsed_keys, 0))
