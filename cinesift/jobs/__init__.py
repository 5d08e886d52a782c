"""One job per named query. Each takes ``(spark, folder)``, reads the project's tables from
``folder`` and returns its result as a DataFrame, with the library's default parameters. Jobs that
save anything write below a fresh folder inside the session's checkpoint folder.

Beside each job, a constant ending in ``_SQL`` states the same result as DuckDB SQL over the tables
registered as views under their names; the tests compare the two.
"""
