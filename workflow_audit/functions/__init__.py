"""Column expressions shared by the operators, and the per-file YAML parser."""
