"""Air-quality warehouse built as Spark DataFrame transformations.

Raw station lookups, sensor readings and hourly weather (landed HTTP bodies) and
two annual country indicator CSVs are turned into a star schema: an hourly
pollution fact enriched with weather, an air-quality index and WHO threshold
flags, an annual indicator fact, analytical views, dashboard queries and
data-quality reports.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
