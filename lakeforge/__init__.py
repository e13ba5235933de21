"""lakeforge: warehouse loading and analytics jobs written as Spark DataFrame plans.

Subpackages: ``functions`` (column expressions), ``operators`` (DataFrame to
DataFrame building blocks), ``sources`` (tables, files, stores), ``plans`` (the
jobs) and ``streaming`` (incremental rollups). ``session.build_session`` makes a
session with the settings the jobs assume.
"""
