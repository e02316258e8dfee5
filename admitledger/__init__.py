"""admitledger: enrolment reconciliation and file merging as Spark jobs.

Subpackages:

* ``functions`` - Column -> Column expressions (blank tests, year labels, flags).
* ``operators`` - DataFrame -> DataFrame operators (conform, filter, dedupe, join,
  fee aggregation, audits, file merges).
* ``sources`` - typed extract readers, workbook reading and writing, object writes.
* ``plans`` - end-to-end report and audit jobs over the extract tables.
* ``streaming`` - incremental jobs: streaming fee metrics and the agent lookup.
"""

__version__ = "0.1.0"
