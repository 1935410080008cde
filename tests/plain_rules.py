"""The parsing rules restated in plain Python, row by row, for brute-force checks."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from decimal import ROUND_HALF_UP, Decimal

ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$")


def text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return str(v)
    return json.dumps(v, separators=(",", ":"))


def integer(v, bits=32):
    ok = isinstance(v, int) and not isinstance(v, bool) and -2 ** (bits - 1) <= v < 2 ** (bits - 1)
    return v if ok else None


def double(v):
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def boolean(v):
    return v if isinstance(v, bool) else None


def decimal2(v):
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return Decimal(str(v)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return None


def array_of_text(v):
    return [text(x) for x in v] if isinstance(v, list) else None


def struct(v, fields):
    if not isinstance(v, dict):
        return None
    return tuple(conv(v.get(name)) for name, conv in fields)


def json_object(raw: bytes | str | None):
    """The payload as a dict, or None unless it is valid UTF-8 holding one JSON object."""
    if raw is None:
        return None
    if isinstance(raw, (bytes, bytearray)):
        try:
            raw = bytes(raw).decode("utf-8")
        except UnicodeDecodeError:
            return None
    try:
        value = json.loads(raw)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def fields_of(obj, fields):
    return tuple(conv(obj.get(name)) if obj is not None else None for name, conv in fields)


def timestamp(s):
    """ISO text read as UTC (Z and offsets applied); anything else is None."""
    if s is None:
        return None
    m = ISO.match(s)
    if not m:
        return None
    y, mo, d, h, mi, se, fr, z = m.groups()
    us = int((fr[1:] + "000000")[:6]) if fr else 0
    t = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(se), us)
    if z and z != "Z":
        sign = 1 if z[0] == "+" else -1
        t -= sign * dt.timedelta(hours=int(z[1:3]), minutes=int(z[4:6]))
    return t


def floor_seconds(t: dt.datetime) -> int:
    return math.floor((t - dt.datetime(1970, 1, 1)).total_seconds())


def utc(t):
    """A pyarrow/pandas timestamp as naive UTC."""
    if t is None:
        return None
    if getattr(t, "tzinfo", None) is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t
