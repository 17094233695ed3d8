"""JSON transaction payloads: validation, lenient amounts, event times, balance JSON.

A transaction value looks like ``{"name":..., "amount":..., "time":...}``. The
payload is decoded once with ``from_json`` into VARIANT fields, which keeps the
last occurrence of a repeated field and the JSON type of each field, so the
lenient integer reading below needs no Python.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reasons for records that cannot be counted.
NOT_JSON = "not json"
NOT_AN_OBJECT = "not an object"
NO_AMOUNT = "no amount"

# Event time text accepted: date, 'T', time, optional fraction, then Z or an offset.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"

_FIELDS = "amount variant, name variant, time variant"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Text that is a number, with or without a fraction or exponent.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once a row, however often and under whatever condition it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _strictly(value: Column, element: str, ended: Callable[[Column], Column]) -> Column:
    """The payload read as ``element`` if it is exactly one JSON value, else null.

    JSON readers stop after the first value. Set in an array before an end mark,
    a payload with anything after its value does not leave two elements.
    """
    both = F.from_json(F.concat(F.lit("["), value, F.lit(',{"_end":1}]')), f"array<{element}>", _STRICT)
    return once(both, lambda b: F.when((F.size(b) == 2) & (ended(F.get(b, F.lit(1))) == 1), F.get(b, F.lit(0))))


def json_fields(value: Column | str) -> Column:
    """Struct of the ``amount``, ``name`` and ``time`` fields as VARIANTs (last occurrence wins).

    Null unless the payload is one JSON object with nothing after it.
    """
    is_object = _c(value).rlike(r"^\s*\{")
    fields = f"struct<{_FIELDS.replace(' variant', ': variant')}, _end: int>"
    return F.when(is_object, _strictly(_c(value), fields, lambda mark: mark["_end"]))


def bad_transaction(value: Column | str, fields: Column | None = None) -> Column:
    """Why a non-null payload cannot be counted, or null when it can.

    ``fields`` is the struct of :func:`json_fields`, where it was read already.
    """
    v = _c(value)
    fields = json_fields(v) if fields is None else fields
    # Other values are only read where there is no object.
    other = ~v.rlike(r"^\s*\{") & _strictly(v, "variant", lambda mark: F.try_variant_get(mark, "$._end", "int")).isNotNull()
    return (
        F.when(fields["amount"].isNotNull(), F.lit(None).cast("string"))
        .when(fields.isNull(), F.when(other, F.lit(NOT_AN_OBJECT)).otherwise(F.lit(NOT_JSON)))
        .when(~F.array_contains(F.json_object_keys(v), "amount"), F.lit(NO_AMOUNT))
    )


def lenient_amount(amount_variant: Column) -> Column:
    """An amount read leniently as a 64-bit integer.

    Integers as they are; fractions truncated toward zero; numeric text parsed
    the same way; ``true`` 1 and ``false`` 0; null, other text and containers 0.
    """
    whole = F.try_variant_get(amount_variant, "$", "bigint")
    text = F.try_variant_get(amount_variant, "$", "string")
    number = F.when(text.rlike(NUMBER_PATTERN), F.trim(text))
    exact = number.try_cast("decimal(38,12)").try_cast("bigint")
    return F.coalesce(whole, exact, number.try_cast("double").try_cast("bigint"), F.lit(0).cast("bigint"))


def event_time(time_variant: Column) -> Column:
    """The ``time`` field as an instant when it is ISO-8601 text with a zone, else null."""
    return instant(F.try_variant_get(time_variant, "$", "string"))


def instant(text: Column) -> Column:
    """ISO-8601 text with a zone as an instant, other text as null."""
    return F.when(text.rlike(EVENT_TIME_PATTERN), text.try_cast("timestamp"))


def json_string(field_variant: Column) -> Column:
    """A field's text when it is a JSON string, else null."""
    return F.when(
        F.schema_of_variant(field_variant) == "STRING",
        F.try_variant_get(field_variant, "$", "string"),
    )


def balance_json(count: Column | str, balance: Column | str, time_text: Column | str) -> Column:
    """Compact ``{"count":c,"balance":b,"time":"t"}``; ``time`` left out when null."""
    return F.to_json(
        F.struct(_c(count).alias("count"), _c(balance).alias("balance"), _c(time_text).alias("time"))
    )
