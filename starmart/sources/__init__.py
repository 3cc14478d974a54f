"""Readers of the input files and the versioned warehouse."""
from starmart.sources.warehouse import Warehouse, workspace

__all__ = [
    "Warehouse",
    "workspace",
]
