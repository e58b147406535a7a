"""Regional market analytics on Spark.

Tallyshire combines public data on sales, tax, shop licences, population, income and employment
into one county-year panel, and derives models, market reports and map layers from it.
"""

__version__ = "0.1.0"
