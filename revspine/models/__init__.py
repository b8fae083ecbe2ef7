"""The bronze, silver and gold models, and the catalog they are published to.

Catalog views must be defined in SQL, so each model is written once in Spark SQL and the query
serves as both the view definition and a DataFrame transformation.
"""
