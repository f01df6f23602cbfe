"""Reconcile a general ledger against its underlying investment holdings using Apache Spark."""

from tieout.plans.calls import drill_down
from tieout.session import build_session
from tieout.sources.books import Books
from tieout.sources.readers import Source

__all__ = ["Books", "Source", "build_session", "drill_down"]
