"""Model catalog, scoring and training.

Fitting uses Spark ML or distributed aggregates; only fitted parameters and
catalog rows reach the Python driver. Linear and centroid models score as native
SQL expressions, so they run inside generated code and are callable from SQL as
temporary functions named after the model binding.
"""
