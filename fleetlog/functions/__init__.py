"""Column-expression building blocks shared by the operators.

Everything here returns a ``pyspark.sql.Column`` made of built-in functions,
so it stays inside whole-stage code generation; nothing calls back into Python.
"""
