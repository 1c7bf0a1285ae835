"""Plain-Python restatements of the feed's rules, used as test oracles.

Each function handles one message at a time with the standard library, so
it shares no code with the Spark jobs it checks.
"""

from __future__ import annotations

import json
import re
from decimal import Decimal, ROUND_DOWN

INT64_MIN, INT64_MAX = -(1 << 63), (1 << 63) - 1
_INTEGER_TEXT = re.compile(r"[+-]?[0-9]+")


class _Reject(Exception):
    pass


def _no_constants(name):
    raise _Reject(name)


def parse_object(text):
    """The message as a dict (last repeated key wins), or None when it is not a JSON object."""
    if text is None:
        return None
    try:
        value = json.loads(text, parse_float=Decimal, parse_constant=_no_constants)
    except (ValueError, _Reject):
        return None
    return value if isinstance(value, dict) else None


def truthy(value) -> bool:
    return bool(value)


def to_int64(value):
    """The loose integer conversion; None when not convertible."""
    if isinstance(value, bool):
        out = int(value)
    elif isinstance(value, int):
        out = value
    elif isinstance(value, Decimal):
        if not value.is_finite():
            return None
        out = int(value.to_integral_value(rounding=ROUND_DOWN))
    elif isinstance(value, str):
        text = value.strip()
        if not _INTEGER_TEXT.fullmatch(text):
            return None
        out = int(text)
    else:
        return None
    return out if INT64_MIN <= out <= INT64_MAX else None


def normalize(food: str) -> str:
    return food.lower().strip()


def check(text):
    """(reason, clean fields) for one message; reason None when accepted."""
    obj = parse_object(text)
    if obj is None:
        return "malformed_json", None
    food, rest = obj.get("food_item"), obj.get("restaurant_id")
    if not truthy(food) or not truthy(rest):
        return "missing_required", None
    if not isinstance(food, str):
        return "bad_food_type", None
    restaurant_id = to_int64(rest)
    if restaurant_id is None:
        return "bad_restaurant_id", None
    if "order_id" in obj:
        order_id = to_int64(obj["order_id"])
        if order_id is None:
            return "bad_order_id", None
    else:
        order_id = 0
    if "location" in obj:
        if not isinstance(obj["location"], str):
            return "bad_location", None
        location = obj["location"].strip()
    else:
        location = "unknown"
    food_item = normalize(food)
    if food_item == "":
        return "blank_food", None
    return None, (order_id, food_item, restaurant_id, location)
