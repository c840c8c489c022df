"""Column expressions for trade messages: JSON decoding and the field rules.

A payload is parsed once into a VARIANT.  VARIANT keeps each JSON token's
kind, which the rules need: a text field must be a JSON string, price may be
a number or a numeric string (exponent form allowed), volume an integer or an
integer string.  A payload that is not exactly one JSON object (truncated,
empty, prose, an array, ``null``) is malformed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from candela.functions.timecols import parse_iso_local

# Limits of the intake's field rules.
MAX_EVENT_ID_LENGTH = 36
MAX_SYMBOL_LENGTH = 10
MAX_PRICE = "9999999.9999"

# White space for the blank tests: space, tab and line breaks.
NON_BLANK = r"[^ \t\n\r]"

INTEGER_TEXT = r"^-?[0-9]+\z"
# Put behind a payload before it is parsed; only when it is found there was the payload one whole value.
END_MARK = "end of payload"
_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_NUMBER_KINDS = _INTEGER_KINDS + ("FLOAT", "DOUBLE")

# Check order for a message's first failure, and the text of each field error.
FIELD_ORDER = ("payload", "eventId", "symbol", "price", "volume", "eventTime")
FIELD_MESSAGES = {
    "payload": "payload is not a JSON object",
    "eventId": "eventId must not be blank and must have at most 36 characters",
    "symbol": "symbol must not be blank and must have at most 10 characters",
    "price": "price is required and must be greater than 0 and at most 9999999.9999",
    "volume": "volume is required and must be a positive integer",
    "eventTime": "eventTime must be an ISO local date-time such as 2026-04-02T10:00:00",
}


def variant_kind(v: Column) -> Column:
    """JSON kind of a value as VARIANT names it: STRING, BIGINT, DECIMAL(p,s), ..."""
    return F.schema_of_variant(v)


def wire_fields(v: Column) -> Column:
    """The fields of a trade message, each as a VARIANT; null if the payload is not a JSON object."""
    names = ("eventId", "symbol", "price", "volume", "eventTime")
    return F.try_variant_get(v, "$", f"struct<{', '.join(f'{n}: variant' for n in names)}>")


def parse_with_end(payload: Column | str) -> Column:
    """The payload and an end mark, parsed as a JSON array.

    The parser ignores whatever follows the first value, such as a second
    object; inside an array with a known end this shows.
    """
    p = F.col(payload) if isinstance(payload, str) else payload
    return F.try_parse_json(F.concat(F.lit("["), p, F.lit(f', "{END_MARK}"]')))


def whole_value(parsed: Column) -> Column:
    """The payload's one value as a VARIANT, or null when it was not exactly one."""
    return F.when(
        F.coalesce(F.try_variant_get(parsed, "$[1]", "string") == END_MARK, F.lit(False)),
        F.try_variant_get(parsed, "$[0]", "variant"),
    )


def object_with_repeats(payload: Column | str) -> Column:
    """A payload that is one whole JSON object as a VARIANT in which the last value of a repeated field counts; else null.

    VARIANT itself takes no repeated fields, so the object is read as a map
    first.  The field behind the payload is only found, as the second of two,
    when the payload was one value.
    """
    p = F.col(payload) if isinstance(payload, str) else payload
    text = F.concat(F.lit('{"payload":'), p, F.lit(',"end":1}'))
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    read = F.from_json(text, "payload map<string, variant>, end int", strict)
    fields = F.map_entries(read["payload"])
    last = F.filter(fields, lambda f, i: ~F.exists(F.slice(fields, i + 2, F.size(fields)), lambda later: later["key"] == f["key"]))
    return F.when((read["end"] == 1) & (F.size(F.json_object_keys(text)) == 2), F.to_variant_object(F.map_from_entries(last)))


def payload_value(payload: str, parsed: Column) -> Column:
    """The one value of a payload, of which ``parsed`` is :func:`parse_with_end`."""
    return F.coalesce(whole_value(parsed), object_with_repeats(payload))


def is_json_object(v: Column) -> Column:
    """True when the parsed payload is a JSON object (``{}`` included)."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False))


def json_kind(v: Column) -> Column:
    """Kind of a VARIANT value as JSON writes it: string, number, boolean, null, object or array."""
    k = F.schema_of_variant(v)
    return (
        F.when(k == "STRING", F.lit("string"))
        .when(k == "BOOLEAN", F.lit("boolean"))
        .when(k == "VOID", F.lit("null"))
        .when(k.startswith("OBJECT<"), F.lit("object"))
        .when(k.startswith("ARRAY<"), F.lit("array"))
        .otherwise(F.lit("number"))
    )


def text_field(v: Column) -> Column:
    """A JSON string exactly as sent; null if missing, null or not a string."""
    return F.when(variant_kind(v) == "STRING", F.variant_get(v, "$", "string"))


def price_field(v: Column, kind: Column) -> Column:
    """A JSON number or numeric string, of the given kind, as an exact ``decimal(38,18)``."""
    as_text = F.try_variant_get(v, "$", "string").try_cast("decimal(38,18)")
    as_number = F.try_variant_get(v, "$", "decimal(38,18)")
    return F.when(kind == "STRING", as_text).when(kind.isin(*_NUMBER_KINDS) | kind.startswith("DECIMAL"), as_number)


def volume_field(v: Column, kind: Column) -> Column:
    """A JSON integer or integer string, of the given kind, as ``bigint``; fractions and overflow give null."""
    text = F.try_variant_get(v, "$", "string")
    return F.when(kind.isin(*_INTEGER_KINDS), F.try_variant_get(v, "$", "bigint")).when(
        (kind == "STRING") & text.rlike(INTEGER_TEXT), text.try_cast("bigint")
    )


@dataclass(frozen=True)
class RuleColumns:
    """Boolean failure flags of one decoded message, one per checked field."""

    payload: Column
    eventId: Column
    symbol: Column
    price: Column
    volume: Column
    eventTime: Column


def rule_failures(
    malformed: Column, event_id: Column, symbol: Column, price: Column, volume: Column, event_time: Column
) -> RuleColumns:
    """Failure flag of each field rule; every flag is a non-null boolean.

    ``event_time`` is the parsed time (null when the text breaks the strict
    ISO rule).  A malformed payload fails only ``payload``.
    """
    ok = ~malformed

    def fails(bad: Column) -> Column:
        return ok & F.coalesce(bad, F.lit(True))

    return RuleColumns(
        payload=malformed,
        eventId=fails(~event_id.rlike(NON_BLANK) | (F.length(event_id) > MAX_EVENT_ID_LENGTH)),
        symbol=fails(~symbol.rlike(NON_BLANK) | (F.length(symbol) > MAX_SYMBOL_LENGTH)),
        price=fails((price <= 0) | (price > F.lit(MAX_PRICE).cast("decimal(38,18)"))),
        volume=fails(volume <= 0),
        eventTime=fails(event_time.isNull()),
    )


def first_failure(rules: RuleColumns) -> Column:
    """Name of the first failing check in the intake's order; null when accepted."""
    expr = None
    for name in FIELD_ORDER:
        flag = getattr(rules, name)
        expr = F.when(flag, F.lit(name)) if expr is None else expr.when(flag, F.lit(name))
    return expr


def failing_fields(rules: RuleColumns) -> Column:
    """Array of (field, message) structs, one per failing field."""
    items = [
        F.when(getattr(rules, name), F.struct(F.lit(name).alias("field"), F.lit(FIELD_MESSAGES[name]).alias("message")))
        for name in FIELD_ORDER
    ]
    return F.filter(F.array(*items), lambda x: x.isNotNull())


def canonical_symbol(symbol: Column | str) -> Column:
    """Symbols compare case-insensitively: upper-case, nothing else changed."""
    s = F.col(symbol) if isinstance(symbol, str) else symbol
    return F.upper(s)


def stored_price(price: Column) -> Column:
    """A wire price rounded half up to four places and stored as ``decimal(18,4)``."""
    return F.round(price, 4).cast("decimal(18,4)")


def parsed_time(text: Column) -> Column:
    """Event time text to ``timestamp_ntz`` under the strict ISO rule."""
    return parse_iso_local(text)
