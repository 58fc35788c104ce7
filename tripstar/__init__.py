"""tripstar: a PySpark engine for taxi-trip ingestion, star-schema modelling and analytics.

Monthly trip files are cleaned, loaded and modelled as a star schema (a trip fact with time and
location dimensions). On top of that sit daily marts, zone revenue and driver reports, peak-hour
detection, redelivery handling and data-quality checks. Every operator is a plain
``DataFrame -> DataFrame`` function built from Spark's own DataFrame operators, so Catalyst plans
and distributes the work; I/O happens only at the edges (``tripstar.sources``).
"""

__version__ = "0.1.0"
