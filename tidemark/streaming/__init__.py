"""Checkpointed Structured Streaming jobs and their per-batch handler."""

from tidemark.streaming.pipeline import EngagementPipeline, PipelineLayout
from tidemark.streaming.runner import run_checkpointed
from tidemark.streaming.state import EngagementState

__all__ = ["EngagementPipeline", "EngagementState", "PipelineLayout", "run_checkpointed"]
