"""DataFrame operators: each takes and returns a DataFrame and stays lazy
unless its docstring says it materialises an intermediate result."""
