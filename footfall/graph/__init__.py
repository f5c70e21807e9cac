"""Iterative graph algorithms. Graphs stay distributed; each step is saved to reliable storage."""
