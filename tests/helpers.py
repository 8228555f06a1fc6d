"""Small feeds built inside tests."""

from __future__ import annotations

import datetime as dt
import json

from postpulse.sources.tables import FEED_SCHEMA

T0 = dt.datetime(2026, 3, 14, 9, 0, 0)


def created_at(ts: dt.datetime) -> str:
    return ts.strftime("%a %b %d %H:%M:%S +0000 %Y")


def post(i: int, text, lang="en", at: dt.datetime | None = None, user="u1", user_id=7,
         lon=None, lat=None, **extra) -> str:
    """A post document as the provider sends it (all names and texts invented)."""
    doc = {"id": i, "created_at": created_at(at or T0), "lang": lang, "text": text,
           "user": {"id": user_id, "name": f"User {user_id}", "screen_name": user}}
    if lon is not None:
        doc["coordinates"] = {"type": "Point", "coordinates": [lon, lat]}
    doc.update(extra)
    return json.dumps(doc)


def feed(spark, values, arrival: dt.datetime | None = None, topic="posts_stream"):
    """A feed with one record per value, offsets in order, arrivals one second apart."""
    base = arrival or T0
    rows = [(topic, 0, i, base + dt.timedelta(seconds=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, FEED_SCHEMA)
