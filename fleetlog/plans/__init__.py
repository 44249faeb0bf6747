"""Plans: the jobs and queries of a deployment, wired from its input tables.

:mod:`fleetlog.plans.queries` holds one function per query, taking a Spark
session and a tables directory; :mod:`fleetlog.plans.jobs` holds the batch
jobs that write tables.
"""
