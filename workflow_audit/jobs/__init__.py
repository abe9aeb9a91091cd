"""Pipeline stages that an operator schedules.

Each job reads its inputs from an ``Audit``, commits its output to a ``Store`` atomically, and returns its counts.
Every job is safe to interrupt at any point and rerun.
"""
