"""Readers and writers: parquet source tables, a live clinic database, text deliveries."""

from visitlake.sources.tables import Sources, read_table
from visitlake.sources.state import shared_folder

__all__ = ["Sources", "read_table", "shared_folder"]
