"""Predefined queries: functions that take a session and a snapshot directory and return a DataFrame.

Queries that run a job use an isolated raw zone and warehouse in the shared scratch space.
"""
