"""meterlake: Spark jobs for utility-meter data.

Readings from electricity, gas, water and heat meters arrive as reading
files and as a message stream.  The jobs validate them, attach each
meter's attributes from the meter file, set aside what cannot be stored,
and report on the stored wide reading table.  Weather history, keyed
loads, file manifests and benchmark tables are handled alongside.

Layout:

* ``functions``  - column expressions (splitting, typing, times).
* ``sources``    - scans of tables, files and streams.
* ``operators``  - DataFrame-to-DataFrame transforms.
* ``sinks``      - writers for tables and exported files.
* ``streaming``  - Structured Streaming jobs.
* ``plans``      - one function per job, ``(spark, root, ...) -> DataFrame``.
"""

__version__ = "0.1.0"
