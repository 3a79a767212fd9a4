"""Column expressions: code normalization, text cleaning, masking, money and lists.

All helpers return ``Column`` objects built from ``pyspark.sql.functions``, so
they run inside whole-stage codegen and never leave the JVM.
"""
