"""A monthly taxi-trip warehouse and daily revenue mart, built from Spark jobs."""

from farehouse.months import Month
from farehouse.sources.monthly_files import MonthlyFiles
from farehouse.sources.warehouse import Warehouse

__all__ = ["Month", "MonthlyFiles", "Warehouse"]
