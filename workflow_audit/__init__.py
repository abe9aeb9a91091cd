"""Spark jobs that find, fix and track outdated actions in the CI workflows of many repositories."""

from workflow_audit.audit import Audit, MissingInput
from workflow_audit.settings import Method, Mode, Settings
from workflow_audit.sources.store import Store

__all__ = ["Audit", "Method", "MissingInput", "Mode", "Settings", "Store"]
