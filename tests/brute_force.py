"""Plain-Python re-implementations used as independent checks in the tests."""

import datetime as dt
import json
import re

import numpy as np
import pyarrow.parquet as pq

from hourcast import schema as S

TIME_RE = re.compile(r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}$")


def parse_time(value):
    if not isinstance(value, str) or not TIME_RE.match(value):
        return None
    try:
        return dt.datetime.fromisoformat(value.replace("T", " ")).astimezone(dt.timezone.utc)
    except ValueError:
        return None


def decoded_messages(path):
    table = pq.read_table(path).to_pydict()
    out = []
    for msg_id, series, payload in zip(table["msg_id"], table["series_id"], table["payload"]):
        try:
            obj = json.loads(payload.decode("utf-8"))
        except (UnicodeDecodeError, ValueError):
            obj = None
        if not isinstance(obj, dict):
            obj = None
        out.append((msg_id, series, obj))
    return out


def first_deliveries(path, time_key):
    best = {}
    for msg_id, series, obj in decoded_messages(path):
        if obj is None:
            continue
        ts = parse_time(obj.get(time_key))
        if ts is None:
            continue
        key = (series, ts)
        if key not in best or msg_id < best[key][0]:
            best[key] = (msg_id, obj)
    return {k: v[1] for k, v in best.items()}


def number(obj, key, integer=False):
    v = obj.get(key)
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    if integer and not isinstance(v, int):
        return None
    return float(v) if not integer else int(v)


def curate_energy(data_dir):
    rows = {}
    for key, obj in first_deliveries(f"{data_dir}/energy_msgs.parquet", S.ENERGY_TIME_KEY).items():
        row = {S.curated_name(f): number(obj, f) for f in S.ENERGY_USED}
        a, b = row["generation_fossil_hard_coal"], row["generation_fossil_brown_coal_lignite"]
        row["generation_coal_all"] = None if a is None or b is None else a + b
        rows[key] = row
    return rows


def stored_forecasts(rows, weights, bias, n):
    """rows: per series, time-ordered list of (timestamp, step or None, ...).
    Returns {(series, ts): predicted} following the scorer's store-then-score order."""
    out = {}
    for series, items in rows.items():
        buffer, pending = [], 0.0
        for ts, step in items:
            out[(series, ts)] = pending
            if step is None:
                continue
            buffer.append(step)
            if len(buffer) == n:
                flat = np.concatenate(buffer)
                pending = float(bias + flat @ weights)
                buffer.pop(0)
            else:
                pending = 0.0 if len(buffer) < n else pending
    return out
