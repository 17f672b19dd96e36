"""Playmart: a Spark warehouse for the request logs and song catalog of a music app."""

from playmart.session import build_session
from playmart.sources.warehouse import Warehouse

__all__ = ["Warehouse", "build_session"]
