"""PageRank and link-graph analytics on Apache Spark."""

from linkloom.errors import (
    EmptyInputError,
    LinkloomError,
    SettingsError,
    VerificationError,
)
from linkloom.operators.graph import Graph
from linkloom.operators.pagerank import Surfer, pagerank, rank_graph

__all__ = [
    "EmptyInputError",
    "Graph",
    "LinkloomError",
    "SettingsError",
    "Surfer",
    "VerificationError",
    "pagerank",
    "rank_graph",
]
