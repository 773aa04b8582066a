"""Grocery basket analytics on Apache Spark: from landed CSV files to reports, exports and models."""

from cartloom.model.star import Model, StoredModel
from cartloom.sources.staging import Staging

__all__ = ["Model", "Staging", "StoredModel"]
__version__ = "0.1.0"
