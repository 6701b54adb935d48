"""Batch jobs. Each takes a session and an input path, and returns its result as a DataFrame.

Jobs that also write tables, models, quarantined rows or a report put them under the ``output`` directory, which
defaults to a new directory in the session's shared storage.
"""
