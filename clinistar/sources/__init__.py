"""Where data comes from and goes to: stored tables, landed files, the warehouse."""

from clinistar.sources.tables import read_table
from clinistar.sources.warehouse import Warehouse

__all__ = ["read_table", "Warehouse"]
