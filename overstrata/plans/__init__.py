"""Predefined queries.

Each public function takes ``(spark, data_dir)``, reads the tables it needs from that directory (see
``sources.tables``) and returns a DataFrame. Each module has a ``<module>_sql`` counterpart with
equivalent DuckDB SQL, and the tests compare the results of the two.
"""
