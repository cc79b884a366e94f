"""ETL stages: landing files to bronze (raw text), bronze to silver (typed), and silver to the star schema.

There are two load modes. Incremental loads keep every source row, quarantine invalid ones and never change a key.
The full refresh rebuilds the `snapshot_` tables from scratch, dropping exact duplicates and rejecting no rows.
"""
