"""Plain-Python versions of the decoding rules, used as independent checks."""

from __future__ import annotations

import json
import re
from decimal import Decimal, InvalidOperation

_NUM = re.compile(r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$")


def whole(v, lo: int, hi: int):
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        text = json.dumps(v)
    elif isinstance(v, str):
        text = v
    else:
        return None
    if not _NUM.match(text):
        return None
    try:
        x = Decimal(text)
    except InvalidOperation:
        return None
    if x != x.to_integral_value():
        return None
    x = int(x)
    return x if lo <= x <= hi else None


def decode_value(value):
    """(user_id, restaurant_id, order_id, score, city_name, food_category) or None."""
    try:
        obj = json.loads(value) if value is not None else None
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    ids = [whole(obj.get(k), -2**63, 2**63 - 1) for k in ("user_id", "restaurant_id", "order_id")]
    score = whole(obj.get("score"), -2**31, 2**31 - 1)
    if None in ids or score is None:
        return None
    return (*ids, score, obj.get("city_name"), obj.get("food_category"))


def decoded_records(records_pdf):
    """{(partition_id, msg_offset): decoded} for valid distinct records."""
    out = {}
    for r in records_pdf.drop_duplicates(["partition_id", "msg_offset"]).itertuples():
        d = decode_value(r.value)
        if d is not None:
            out[(r.partition_id, r.msg_offset)] = d
    return out
