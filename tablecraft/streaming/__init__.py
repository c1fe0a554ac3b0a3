"""Streaming jobs: exactly-once file ingestion and continuously updated movement tables."""
from tablecraft.streaming.towers import (
    read_silences,
    start_silence_alerts,
    start_unrepeated_messages,
)

__all__ = [
    "read_silences",
    "start_silence_alerts",
    "start_unrepeated_messages",
]
