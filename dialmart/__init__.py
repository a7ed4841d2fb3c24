"""A call-centre sales warehouse on Apache Spark that builds fact tables, commissions and audits from source feeds."""

from dialmart.rules import Rules
from dialmart.session import build_session
from dialmart.sources.warehouse import Warehouse

__all__ = ["Rules", "Warehouse", "build_session"]
