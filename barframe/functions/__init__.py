"""Column expressions for dates, numbers, CSV text, time series windows and indicators.

Arguments typed ``str`` are column names or Spark SQL expressions. Each function builds a single
SQL expression rather than a tree of ``Column`` calls, which keeps wide plans fast to build.
"""
