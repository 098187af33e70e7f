"""Hearthbook: a Spark pipeline that loads statement files into a single categorised ledger."""

from hearthbook.session import build_session
from hearthbook.sources.warehouse import Warehouse

__all__ = ["Warehouse", "build_session"]
