"""Access control analytics on DataFrames: who holds each right and how they obtained it.

These modules report on a log of grants and revokes. They do not enforce access control.
"""
