"""Parquet tables in Spark's catalog that can be replaced while they are being read."""

from smeltery.storage.database import Database
from smeltery.storage.table import Table

__all__ = ["Database", "Table"]
