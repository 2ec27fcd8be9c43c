"""Readers and writers for input tables, warehouses, CSV files and scratch space."""
