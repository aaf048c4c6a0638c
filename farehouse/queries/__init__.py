"""Every job, check and report as a function of a session and a snapshot folder.

Checks and reports read the snapshot directly. A job that writes is rehearsed in a sandbox that is
restored from the snapshot, and returns what it stored; the snapshot itself is never changed.

A constant ending in `_SQL` states the result of the function above it in DuckDB's SQL, over views
named like the snapshot's tables. The tests hold each function to its statement.
"""
