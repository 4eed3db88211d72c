"""DataFrame operators: relational building blocks, dimension and fact builders,
keyed lookup tables, table loads and quality checks."""
