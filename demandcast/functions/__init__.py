"""Column expressions: time parsing, station ids, file names and calendar parts.

All of them are built-in Spark expressions, so they run inside whole-stage code generation.
"""
