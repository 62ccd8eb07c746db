"""dialnet: call-graph analytics on Spark DataFrames.

The library turns daily call-pair snapshots, an account registry and a
blacklist into point-in-time contact sets, contact-overlap scores, a
labelled user call graph, triangle reports and graph features.  Every
operator is a plain function from DataFrames to DataFrames so that
Catalyst sees whole plans; nothing is collected to the driver.

Sub-packages:

* ``functions`` - column expressions: phone ids, call-time parsing, text lines.
* ``sources``   - table readers, the seed export parser, text sinks and
  versioned keyed tables.
* ``operators`` - reusable relational building blocks (cohorts, contacts,
  overlap scoring, graph construction, triangles, iterative graph algorithms).
* ``plans``     - the end-to-end jobs with their standard parameters.
* ``streaming`` - Structured Streaming ingest and running counts.
"""

__version__ = "0.1.0"
