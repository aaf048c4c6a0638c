"""Models of typical trips, fitted from Spark aggregates over all such trips.

Functions that run inside tasks are nested and use only numpy and pandas, so that executors do not
need this package installed.
"""
