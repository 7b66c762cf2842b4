"""Column expressions built from Spark's built-in functions (no Python UDFs).

Each helper takes and returns ``Column`` objects, so it stays inside whole-stage
code generation or, for array work, inside the JVM's higher-order functions.
"""
