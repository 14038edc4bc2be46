"""Job definitions, with one package per domain.

A job takes a ``Workspace`` and its run date or other parameters. Each package's ``queries`` module exposes
its jobs as ``(spark, data_dir)`` functions that run for fixed dates and write to a temporary workspace.
"""
