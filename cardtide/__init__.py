"""Spark jobs for a card issuer's account life-cycle analytics.

``plans`` contains the batch jobs and ``streaming`` the streaming jobs. Both are built from
``operators`` and ``models`` (DataFrame transformations), ``functions`` (column expressions) and
``sources`` (readers and writers).
"""

from cardtide.rules import Rules
from cardtide.session import build_session

__all__ = ["Rules", "build_session"]
