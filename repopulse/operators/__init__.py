"""DataFrame -> DataFrame operators.

Every grouping, join and window takes optional leading ``keys`` (such as
``["repo"]``), so one job computes the metrics of many repositories at once;
with no keys all rows are taken as one project.
"""
