"""Named jobs: each reads a folder of stored tables and returns a DataFrame.

Every job takes ``(spark, base_dir, **parameters)``; jobs that store results also
take an output folder, which defaults to a fresh folder under the warehouse.
"""
