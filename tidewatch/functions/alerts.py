"""Alert payloads: a reading's own JSON with a readable time and the disconnect markers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewatch.functions.time import utc_datetime_text

# Markers written into every disconnect alert: the state "event" and the name 断线 ("disconnected").
ALERT_STATE = "event"
ALERT_NAME = "断线"


def alert_payload(payload: Column, t: Column, state: str = ALERT_STATE,
                  name: str = ALERT_NAME) -> Column:
    """JSON text holding every field of ``payload`` unchanged (unknown fields and the misspelled
    ``warring_*`` fields included), except ``collect_time`` set to ``t`` as
    ``YYYY-MM-DD HH:MM:SS`` UTC, and ``warning_state``/``warning_name`` added or replaced. Of a repeated
    key the last counts.
    """
    fields = F.from_json(payload, "map<string,variant>")
    replaced = ("collect_time", "warning_state", "warning_name")
    keys, entries = F.map_keys(fields), F.map_entries(fields)
    last = lambda e, i: ~F.exists(F.slice(entries, i + 2, F.size(entries)), lambda later: later["key"] == e["key"])
    once = F.when(F.size(F.array_distinct(keys)) == F.size(keys), fields).otherwise(
        F.map_from_entries(F.filter(entries, last)))
    kept = F.map_filter(once, lambda k, v: ~k.isin(*replaced))
    added = F.create_map(
        F.lit("collect_time"), utc_datetime_text(t).cast("variant"),
        F.lit("warning_state"), F.lit(state).cast("variant"),
        F.lit("warning_name"), F.lit(name).cast("variant"),
    )
    return F.to_json(F.map_concat(kept, added))
