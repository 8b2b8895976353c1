"""Carrel: a library usage warehouse on Apache Spark."""

from carrel.feeds import Delivery
from carrel.rules import LoadPolicy
from carrel.session import build_session
from carrel.sources.store import TableStore
from carrel.warehouse import Warehouse

__all__ = [
    "Delivery",
    "LoadPolicy",
    "TableStore",
    "Warehouse",
    "build_session",
]
