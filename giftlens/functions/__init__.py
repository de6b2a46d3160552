"""Column expressions shared by the operators: text cleaning, business rules
and display labels. All are built from ``pyspark.sql.functions``."""
