"""File I/O for feeds, stored tables and scratch space."""
