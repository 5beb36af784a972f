"""Runnable jobs: each takes a session and a table folder and returns a DataFrame.

A job reads the stored tables it needs with their declared schemas and hands
them to the operators.  Jobs whose product is a written table write it below
the session's checkpoint folder and return the table read back.
"""
