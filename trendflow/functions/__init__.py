"""Column functions: each takes and returns a ``Column``, built from Spark built-ins."""

from trendflow.functions.text import format_mention, payload_text
from trendflow.functions.time import event_time, floor_to_seconds, valid_mtime

__all__ = ["payload_text", "format_mention", "event_time", "floor_to_seconds",
           "valid_mtime"]
