"""tachyard: compressor-fleet telemetry cleaning, failure-model training and
maintenance monitoring on Spark.

The library is a set of ``DataFrame -> DataFrame`` operators (``operators``,
``functions``, ``models``), the sources and sinks they read and write
(``sources``), streaming forms of the cleaning and monitoring jobs
(``streaming``) and end-to-end jobs that wire them to the fleet tables
(``plans``).
"""

__version__ = "0.1.0"
