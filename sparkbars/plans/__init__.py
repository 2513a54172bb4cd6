"""Jobs over bar tables: each takes a SparkSession and the folder holding the tables.

Tables are Parquet datasets named ``<folder>/<table>.parquet``. The jobs only
compose the operators in ``sparkbars.operators`` and ``sparkbars.sources``.
"""
