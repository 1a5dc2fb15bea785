"""campusflow: yearly attendance and publication reporting over raw campus logs, on Spark.

Subpackages:

* ``functions`` - column expressions that read one raw log line.
* ``operators`` - DataFrame-to-DataFrame steps: parsing, facts, yearly
  measures, ordering, quality checks, visit pairing, sketches.
* ``sources``   - readers and writers for stored tables, raw text logs and
  the text report.
* ``plans``     - whole jobs: the report, the batch job, the incremental
  report store, ingest-then-report, and one function per job over a folder
  of stored tables.
* ``streaming`` - exactly-once landing of feeds and the live report.
"""
