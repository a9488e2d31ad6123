"""Test helpers: result comparisons, generated tables and row-by-row reference implementations."""
