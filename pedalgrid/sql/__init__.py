"""Reference SQL (DuckDB dialect) stating what several queries return.

Each constant is a plain SELECT over the tables registered as views under their own
names; tests run it next to the Spark job and compare the rows.  The fragments below
spell out the shared rules once: band cut points, labels and printf-style rounding.
"""
