"""Regional daily-indicator panels and their dashboard queries, as Spark DataFrame jobs.

Subpackages:

* ``sources``    reading the feed, population, boundaries and request log; snapshots and sinks
* ``functions``  column expressions: cleaning, rates, text, geometry checks
* ``operators``  DataFrame operators: filters, revisions, windows, joins, aggregates, classes
* ``plans``      the panel, views, request batches, reports, stored-panel jobs, query entry points
* ``streaming``  the panel and the national latest row kept current from a feed stream
"""
