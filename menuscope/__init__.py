"""menuscope: restaurant listing and menu analytics on Spark.

The package turns crawled result pages and menu pages into an append-only,
all-text history, types that history, derives each restaurant's and each
dish's latest version with the change since the one before, and builds
summary tables of prices, price bands, menu sizes and ratings.

Every operator is a function from DataFrames to a DataFrame, so Catalyst
plans the whole chain; only HTML extraction runs Python, inside
``mapInArrow``.
"""

__version__ = "0.1.0"
