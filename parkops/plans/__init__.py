"""Jobs over a folder of park tables.

Each function takes ``(spark, tables_dir)``, reads the tables it needs with
their declared schemas and runs one operator with its standard parameters.
These are the entry points a scheduler or notebook calls.
"""
