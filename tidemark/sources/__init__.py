"""Readers for the content dimension, the source events table and the change topic."""

from tidemark.sources.tables import (
    read_change_messages,
    read_content,
    read_event_history,
    table_path,
)
from tidemark.sources.topic import message_text, read_change_stream, stream_glob

__all__ = [
    "message_text",
    "read_change_messages",
    "read_change_stream",
    "read_content",
    "read_event_history",
    "stream_glob",
    "table_path",
]
