"""Column expressions used by the cleaners and reports.

Every function here returns a native ``Column``: it runs inside the JVM,
joins whole-stage code generation and never raises on junk input.
"""
