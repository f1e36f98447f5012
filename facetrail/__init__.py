"""facetrail: entity analytics on Spark.

Operators and jobs for entities (manufactured units, web sessions) whose
attributes are loosely structured and change over time: point-in-time
snapshots, nested change histories, time-on-page ranking, pivoting between
key/value rows and maps, and conversion between delimited text, Avro and
Protocol Buffers.  Every operator is a function from DataFrames to a
DataFrame; jobs read and write folders given as arguments.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
