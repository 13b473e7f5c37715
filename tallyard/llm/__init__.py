"""Operators that turn a raw text corpus into training data for language models.

This subpackage is optional: it requires the ``llm`` extra, and nothing else in the library imports it.
:mod:`tallyard.llm.jobs` applies each operator to a directory of tables.
"""
