"""Column expressions. They use only built-in Spark functions, so they benefit from code generation.

Arguments such as `column` and `numerator` are SQL expressions, usually just a column name.
"""
