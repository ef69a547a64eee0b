"""The campaign's rules and reports as DataFrame plans.

Functions that take ``(spark, source, config)`` return complete reports. Those that take a ``Warehouse`` or
DataFrames are building blocks shared by reports, jobs and streams.
"""
