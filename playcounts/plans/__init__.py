"""Named jobs and reports, each a function taking a Spark session and the data directory.

They wire the rest of the package together with the service's default settings. Jobs that write use
a new directory under ``spark.checkpoint.dir`` and return the output read back from it. To keep the
output, call the underlying job with your own paths.

Each constant ending in ``_SQL`` is the DuckDB reference query for the function next to it. It is
written for clarity rather than scale, and the tests check that the two give the same result.
"""
