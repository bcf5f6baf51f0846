"""Connected components and related graph analytics on Spark DataFrames."""

from skerry.operators.components import METHODS, Components, connected_components
from skerry.plans.limits import IterationLimitError
from skerry.plans.scratch import Scratch
from skerry.sources.edge_lists import EdgeListError, read_edge_list, write_edge_list
from skerry.sources.generators import path_graph, scale_free_graph

__all__ = [
    "METHODS",
    "Components",
    "EdgeListError",
    "IterationLimitError",
    "Scratch",
    "connected_components",
    "path_graph",
    "read_edge_list",
    "scale_free_graph",
    "write_edge_list",
]
