"""Jobs over named tables: each function takes ``(spark, base_dir)`` and returns a DataFrame.

Reference SQL constants beside the jobs state, in plain SQL over the same
tables, what each deterministic job must return; the tests compare both.
"""
