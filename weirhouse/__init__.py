"""Layered table pipelines for batch and streaming data on PySpark."""

from weirhouse.storage import scratch_scope
from weirhouse.streaming.group import StreamGroup
from weirhouse.streaming.job import StreamJob
from weirhouse.workspace import Workspace

__all__ = ["StreamGroup", "StreamJob", "Workspace", "scratch_scope"]
