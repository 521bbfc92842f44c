"""shelfwise: lending analytics for a multi-branch e-library on Spark.

The library works on six stored tables (libraries, categories, books, users,
queues and loans) plus raw inputs (a catalogue export, simulated hours, borrow
requests and a circulation event stream).  Everything is expressed as Spark
DataFrame transformations so that Catalyst plans the work and the same code
runs on a laptop or on a cluster.

Layout:

* ``functions``  - column expressions (time arithmetic, rounding, labels)
* ``sources``    - reading and writing tables, the catalogue CSV, JDBC export
* ``operators``  - DataFrame -> DataFrame building blocks
* ``plans``      - ready-made jobs taking ``(spark, root)``: load tables from a
                   folder and run one operator or report
* ``streaming``  - Structured Streaming jobs over the circulation event log
"""

from shelfwise.config import AS_OF, ORIGIN, Policy, DEFAULT_POLICY

__all__ = ["AS_OF", "ORIGIN", "Policy", "DEFAULT_POLICY"]
