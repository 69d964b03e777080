"""Ready-made jobs over a folder of tables: each function takes
``(spark, base_dir)``, reads the tables it needs from ``base_dir`` and returns
its result as a DataFrame."""
