"""Column expressions shared by the operators; all run inside the JVM."""

from rulefleet.functions.ids import normalize_id, catalog_id, sample_id_key
from rulefleet.functions.durations import duration_seconds, is_duration
from rulefleet.functions.natural import natural_key
from rulefleet.functions.sizes import (
    map_value_chars, map_value_bytes, readable_size, utf8_bytes,
)
from rulefleet.functions.times import (
    note_time_ms, epoch_seconds, epoch_millis_whole_second, tick_after,
    from_epoch_seconds,
)
from rulefleet.functions.choice import uniform_choice

__all__ = [
    "normalize_id", "catalog_id", "sample_id_key", "duration_seconds",
    "is_duration", "natural_key", "map_value_chars", "map_value_bytes",
    "readable_size", "utf8_bytes", "note_time_ms", "epoch_seconds",
    "epoch_millis_whole_second", "tick_after", "from_epoch_seconds",
    "uniform_choice",
]
