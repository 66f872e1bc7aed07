"""hopwatch: network device health and topology analytics on Spark.

The package turns a stream of device signal messages into per-device health,
keeps a keyed device table current, folds traceroute output into routes and a
topology graph, and answers operational questions (which routes pass through a
failing device, how failures roll up by provider, which modems degrade).

Layout:

* ``sources``   -- readers for tables, delimited files, streams and JDBC stores
* ``sinks``     -- writers for delimited files, topics and keyed JDBC tables
* ``functions`` -- column expressions shared by the operators
* ``operators`` -- DataFrame -> DataFrame building blocks
* ``streaming`` -- Structured Streaming jobs and the per-device state function
* ``plans``     -- ready-made jobs of ``(spark, data_dir) -> DataFrame``
"""

__version__ = "0.1.0"
