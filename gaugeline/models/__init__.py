"""Rating, clustering and forecasting models fitted to the fact tables.

Per-indexer and per-deployment parameters are kept in DataFrames. Iterative fits checkpoint their
state to the shared folder, so losing an executor requires recomputing at most one step.
"""
