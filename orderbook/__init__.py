"""Order-to-cash analytics for a network of training centres, on Apache Spark."""

from orderbook.config import Codes
from orderbook.session import build_session
from orderbook.sources.scratch import scratch_scope
from orderbook.sources.tables import Tables

__all__ = ["Codes", "Tables", "build_session", "scratch_scope"]
