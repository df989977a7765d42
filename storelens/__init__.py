"""Conversion analytics for multiple online stores, built on PySpark.

`storelens.jobs.JOBS` lists all runnable jobs; `python -m storelens --help` describes them.
"""
