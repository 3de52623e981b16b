"""tidepool: event-stream and change-log analytics as Spark DataFrame operators.

The package turns raw app behaviour logs, database change logs, sensor text
feeds, click logs and SEG-Y seismic files into facts, dimensions and windowed
summaries.  Every operator is a ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so Catalyst plans it and the same code runs on a laptop
or a large cluster.

Sub-packages:

* ``sources``   -- readers for topics, change logs, text, SEG-Y files.
* ``functions`` -- column-level helpers (time formatting, strict parsing, keywords).
* ``operators`` -- reusable stream operators (running aggregates, windows, joins,
                   lateness, top-N, sequence matching).
* ``plans``     -- the warehouse and operator jobs, one function per job.
* ``streaming`` -- Structured Streaming forms that checkpoint and restart.
"""

__version__ = "0.1.0"
