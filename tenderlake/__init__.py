"""Ingest, model, validate and analyse Brazilian public-procurement notices on Spark."""

from tenderlake.session import get_session
from tenderlake.sources.warehouse import Warehouse

__all__ = ["Warehouse", "get_session"]
