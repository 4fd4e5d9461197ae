"""Bounded inputs: the standard tables, literal rows, ranges and uploaded files."""
