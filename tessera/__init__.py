"""tessera: table and stream analytics written as Spark DataFrame jobs.

Subpackages:

* ``sources``   -- readers and writers (text, delimited, CSV, JSON, Parquet, JDBC, shards)
* ``functions`` -- column expressions shared by the jobs (tokenising, address parsing, ...)
* ``operators`` -- reusable relational building blocks (range join, pairs, top-k, ...)
* ``plans``     -- the analyses: movie ratings, job ads, logs, grades, graphs, sparse cells
* ``streaming`` -- Structured Streaming jobs over keyed topic records
"""

from tessera.session import get_session, work_dir

__all__ = ["get_session", "work_dir"]
