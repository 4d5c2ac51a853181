"""Plain-Python models of the feed rules, used as brute-force models.

``decode`` reads one payload the way the speed layer must; ``run_stream``
walks the feed one broker minute at a time and applies the watermark rule
with explicit state, the way a streaming engine does.
"""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import datetime, timezone

FIELDS = ("timestamp", "id", "antenna_id", "bytes", "app")
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1
MINUTE_US = 60_000_000


def _micros(moment: datetime) -> int:
    delta = moment - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds


def _time(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v * 1_000_000
    if isinstance(v, str):
        text = v.strip()
        if "T" not in text:
            return None
        if text.endswith(("Z", "z")):
            text = text[:-1] + "+00:00"
        try:
            moment = datetime.fromisoformat(text)
        except ValueError:
            return None
        if moment.tzinfo is None:
            return None
        return _micros(moment)
    return None


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return json.dumps(v, separators=(",", ":"))


def _long(v):
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    return v if LONG_MIN <= v <= LONG_MAX else None


def decode(value: bytes | None) -> tuple:
    """(timestamp micros, id, antenna_id, bytes, app) of one payload."""
    if value is None:
        return (None,) * 5
    try:
        obj = json.loads(bytes(value).decode("utf-8", errors="replace"))
    except ValueError:
        return (None,) * 5
    if not isinstance(obj, dict):
        return (None,) * 5
    return (
        _time(obj.get("timestamp")),
        _text(obj.get("id")),
        _text(obj.get("antenna_id")),
        _long(obj.get("bytes")),
        _text(obj.get("app")),
    )


def _add(total, value):
    if value is None:
        return total
    return value if total is None else total + value


def run_stream(messages, user_ids_count, window_us=5 * MINUTE_US, delay_us=MINUTE_US, key="antenna_id"):
    """Simulate the append-mode windowed sum over broker-minute micro-batches.

    ``messages``: iterable of (broker_time_us, payload); ``user_ids_count``:
    id -> number of dimension rows.  Returns (emitted rows, dropped rows).
    """
    batches = defaultdict(list)
    for broker_us, payload in messages:
        batches[broker_us - broker_us % MINUTE_US].append(decode(payload))
    watermark, latest = 0, None
    state: dict = {}
    dropped = 0
    for batch in sorted(batches):
        batch_latest = None
        for ts, uid, antenna, nbytes, app in batches[batch]:
            copies = user_ids_count.get(uid, 0) if uid is not None else 0
            if copies == 0 or ts is None:
                continue
            batch_latest = ts if batch_latest is None else max(batch_latest, ts)
            start = ts - ts % window_us
            if start + window_us <= watermark:
                dropped += copies
                continue
            k = {"antenna_id": antenna, "id": uid, "app": app}[key]
            for _ in range(copies):
                state[(start, k)] = _add(state.get((start, k), "empty") if (start, k) in state else None, nbytes)
        if batch_latest is not None:
            latest = batch_latest if latest is None else max(latest, batch_latest)
            watermark = max(watermark, latest - delay_us)
    emitted = [(start, k, v) for (start, k), v in state.items() if start + window_us <= watermark]
    return emitted, dropped
