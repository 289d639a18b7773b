"""rinklake: turn nested JSON feeds into typed analytics tables on Spark.

Subpackages:

* ``functions`` – typed reads of JSON values and declarative column maps;
* ``sources``   – raw tables, collection pages, fetched documents, table I/O;
* ``operators`` – reusable DataFrame operators (first-per-key, flatten,
  key profiles, gated upserts, backlog and staging logic, keyed fetch);
* ``plans``     – the hockey column maps and analyses built from operators;
* ``jobs``      – entry points that read a folder of tables and return or
  write results;
* ``streaming`` – Structured Streaming versions of the staging, fact and
  upsert jobs.
"""

__version__ = "0.1.0"
