"""Column expressions composed of built-in functions. Invalid input returns null regardless of ANSI mode."""
