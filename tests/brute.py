"""Plain-Python statements of key-set rules, used as independent checks of the Spark jobs."""

from __future__ import annotations

import datetime as dt
import json
import re

ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2})?)?")


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def parse_time(text: str) -> dt.datetime | None:
    """UTC wall-clock time of full ISO text, or None."""
    m = ISO.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, off = m.groups()
    try:
        value = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0), int((frac or "").ljust(6, "0")))
    except ValueError:
        return None
    if off and off != "Z":
        sign = 1 if off[0] == "+" else -1
        value -= sign * dt.timedelta(hours=int(off[1:3]), minutes=int(off[4:6]))
    return value


def check_line(line: str, schema: dict[str, str]):
    """('blank', None), (reason, None) or (None, record) for one line; schema maps field -> 'bigint'|'timestamp'."""
    text = line.strip(" \t\r")
    if text == "":
        return "blank", None
    try:
        obj = json.loads(text, object_pairs_hook=_no_duplicates)
    except ValueError:
        return "not_object", None
    if not isinstance(obj, dict) or text.startswith("﻿"):
        return "not_object", None
    if any(k not in obj for k in schema):
        return "missing_field", None
    record = {}
    for name, kind in schema.items():
        v = obj[name]
        if v is None:
            record[name] = None
        elif kind == "bigint":
            if isinstance(v, bool) or not isinstance(v, int) or not (-(2**63) <= v < 2**63):
                return "bad_value", None
            record[name] = v
        else:
            t = parse_time(v) if isinstance(v, str) else None
            if t is None:
                return "bad_value", None
            record[name] = t
    return None, record


def key_set(lines, schema):
    """The valid records of ``lines`` as tuples in schema order, repeats kept."""
    out = []
    for line in lines:
        reason, record = check_line(line, schema)
        if reason is None:
            out.append(tuple(record[k] for k in schema))
    return out
