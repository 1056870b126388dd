"""tesserae: analyst workloads as Spark DataFrame jobs.

The package is a set of plain functions over Spark ``DataFrame`` and
``Column`` objects.  Building blocks live in ``functions`` (column
expressions), ``operators`` (frame-level operations such as gapless
numbering or size-checked lookups), ``sources`` (table, CSV and HTML
readers and writers); the jobs that compose them live in ``plans`` and
``streaming``.
"""

__version__ = "0.1.0"
