"""railyard: rail ticket sales and service-performance analytics on Spark.

The package turns raw ticket sales and a station lookup into cleaned, typed
tables (bronze, silver, a normalised model and a star schema), audits their
quality, and reports on punctuality, compensation, revenue, refunds and
demand.  Every step is a DataFrame transformation that Spark plans and runs.
"""

__version__ = "0.1.0"
