"""Reusable DataFrame operators used to build the jobs in ``quern.plans``."""
