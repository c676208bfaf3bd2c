"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillroll.llm.storage import stored
from tillroll.operators import components as groups


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (``a``, ``b`` long) is connected to, for all but the smallest ones."""
    return groups.components(edges, stored)
