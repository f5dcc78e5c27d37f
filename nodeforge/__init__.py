"""nodeforge: graph-learning and molecular-data jobs on Spark DataFrames.

Graph jobs turn interaction, citation and graph-collection tables into typed
graphs, split and sample them repeatably, compute neighbourhood features and
train, apply and score graph models.  Molecular jobs parse large collections of
structure, restraint, run-parameter and energy files stored as text lines and
clean, compare and summarise them.  Every job is a function from DataFrames to
DataFrames; the heavy work runs as Spark joins, aggregations and windows.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "training"]
