"""Public-transport connectivity analytics on PySpark.

The package turns GTFS timetables and locality boundaries into a table of direct connections, and runs
accessibility queries against that table.

* ``functions``: column expressions.
* ``toolkit``: general utilities for skewed data and intermediate storage.
* ``sources``: readers and writers.
* ``operators``: DataFrame transformations.
* ``plans``: queries and jobs that run the operators on a directory of tables.
* ``streaming``: jobs that update results incrementally as rows arrive.
"""

__version__ = "0.1.0"
