"""skillgrid: Spark jobs for effective-dated workforce skill matching and word counting.

The package is organised by layer:

* ``sources``   - typed readers and writers (Parquet tables, text files, JDBC).
* ``functions`` - column expressions (validity windows, the 9999-12-31 sentinel,
  word splitting, skill-code sets).
* ``operators`` - DataFrame -> DataFrame building blocks (filters, horizon
  expansion, ordered string aggregation, set-containment join, audit columns,
  surrogate keys).
* ``plans``     - end-to-end queries and batch jobs that read a folder of tables.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
