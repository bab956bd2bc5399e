"""grantscope: patent-grant analytics on Spark.

Cleans raw patent extracts into typed warehouse tables, ranks inventors,
companies, countries and technology sectors, derives growth, shares and trend
forecasts, and writes CSV and JSON reports, all as DataFrame plans.
"""

__version__ = "0.1.0"
