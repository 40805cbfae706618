"""Produce test data: generate related tables, export them as runs, inject faults and deliver to the landing zone."""
