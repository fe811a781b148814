"""Column functions. Those that read vertices are Arrow UDFs; all others are built-in expressions."""
