"""starloom: star schemas, quality gates and KPI tables as Spark DataFrame jobs.

Layers:

* ``sources``   declared input schemas, readers, sinks and payload flattening
* ``functions`` column expressions: text cleaning, keys, calendars, classifiers
* ``operators`` table operators: current versions, ranks, dense ids, star
  builders, quality gates and statistics
* ``plans``     domain jobs (awards, filings, prescriptions, grid, games,
  sports, media, crypto, vulnerabilities, risk, currency, operations)
* ``streaming`` Structured Streaming forms of the operational monitors
"""

__version__ = "0.1.0"
