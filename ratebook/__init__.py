"""Versioned rate cards on Spark: validate price files, reprice drafts and publish new versions."""

from ratebook.operators.publishing import Signature
from ratebook.plans.load_plan import Load, LoadOptions
from ratebook.session import get_spark
from ratebook.sources.store import Store, open_tables
from ratebook.status import Status
from ratebook.tables import Tables

__all__ = [
    "Load",
    "LoadOptions",
    "Signature",
    "Status",
    "Store",
    "Tables",
    "get_spark",
    "open_tables",
]
