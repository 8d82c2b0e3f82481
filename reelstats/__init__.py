"""reelstats: Spark-native analytics for a movie-ratings service.

The package turns raw rating data into cleaned tables, rating reports, abuse
alerts (batch and streaming) and matrix-factorisation recommendations. Every
operator is a function from DataFrames to DataFrames; jobs in ``plans`` read
the service's tables from a folder and compose those operators.

Subpackages:

* ``sources``    -- table, CSV, warehouse, Parquet and metadata-service I/O
* ``functions``  -- column expressions (parsing, dates, bins, JSON)
* ``operators``  -- cleaning, catalogue, rating statistics, anomaly detection
* ``streaming``  -- Structured Streaming detectors, sinks and the monitor
* ``recommend``  -- ALS training, evaluation and recommendation
* ``plans``      -- end-to-end jobs over a folder of tables
"""

__version__ = "0.1.0"
