"""Statistical models fitted on historical data.

Each model is a table of parameters, fitted by aggregation and applied by a join.
"""
