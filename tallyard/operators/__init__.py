"""Generic, table-agnostic DataFrame transformations.

All operators assume the data may be skewed, with a single key accounting for a large share of the rows.
"""
