"""Ready-made queries, each a function of a session and a folder of Parquet tables.

They wire the plans and jobs to a dataset. One that has to store something does so in a new scratch
warehouse inside the session's shared folder. ``sql/`` restates most of them for DuckDB.
"""
