"""Reading and writing: raw log files, input tables, published outputs and scratch space."""
