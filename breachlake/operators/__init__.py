"""Generic table operators that take and return DataFrames and contain no incident-specific logic.

Inputs may be heavily skewed on any key, group or value. No operator here shuffles a skewed group into a single
task, and the amount of data collected to the driver does not depend on the row count.
"""
