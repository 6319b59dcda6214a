"""Column expressions used across the library; all run inside the JVM."""

from meetpulse.functions.time import (
    calendar_parts, epoch_ms_to_time, hour_floor, hour_label, hours_before, tumbling_window,
)
from meetpulse.functions.text import (
    card_json, is_json, is_json_object, payload_text, topic_names,
)

__all__ = [
    "calendar_parts", "epoch_ms_to_time", "hour_floor", "hour_label", "hours_before",
    "tumbling_window", "card_json", "is_json", "is_json_object", "payload_text", "topic_names",
]
