"""Shared CLI argument definitions and the command context built from them."""

from __future__ import annotations

import argparse
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import SparkSession

from farehouse.cli.reports import LIVE_REPORTS, REPORTS
from farehouse.months import Month
from farehouse.queries.catalog import get_all_queries
from farehouse.sources.monthly_files import MonthlyFiles
from farehouse.sources.warehouse import Warehouse

_SCOPES = ("batch", "table")

ARGUMENTS: Mapping[str, Mapping] = {
    "month": {"type": Month.of, "help": "the month, as YYYY-MM or as any day in it"},
    "months": {
        "type": Month.of,
        "nargs": "+",
        "metavar": "month",
        "help": "months, as YYYY-MM",
    },
    "first": {"type": Month.of, "help": "the first month, as YYYY-MM"},
    "last": {"type": Month.of, "help": "the last month, as YYYY-MM"},
    "release": {"type": int, "help": "the number that the release command printed"},
    "live_report": {"choices": LIVE_REPORTS},
    "report": {"choices": REPORTS, "metavar": "report", "help": "one of: %(choices)s"},
    "query": {
        "choices": get_all_queries(),
        "metavar": "query",
        "help": "one of those listed below",
    },
    "--warehouse": {"required": True, "help": "the warehouse's storage root"},
    "--prefix": {"default": "", "help": "put in front of the warehouse's namespaces"},
    "--mart-by": {
        "choices": ("batch", "pickup_month"),
        "default": "batch",
        "help": "how the warehouse's mart is partitioned",
    },
    "--landing": {"required": True, "help": "the folder of raw monthly files"},
    "--inbox": {"required": True, "help": "the folder of Parquet files to read"},
    "--target": {"required": True, "help": "the folder to write monthly files to"},
    "--snapshot": {"required": True, "help": "the folder of exported tables"},
    "--output": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
    "--raw": {
        "help": "the folder of raw monthly files, for the reports that read them"
    },
    "--only": {
        "type": Month.of,
        "nargs": "+",
        "metavar": "MONTH",
        "help": "the batches to read",
    },
    "--vendors": {"help": "Parquet with all vendor labels; by default they stay"},
    "--payment-types": {
        "help": "Parquet with all payment type labels; by default they stay"
    },
    "--run-id": {"help": "names the run in the audit log; reuse it for a retry"},
    "--gate": {
        "choices": _SCOPES,
        "default": "batch",
        "help": "what must not be empty in staging",
    },
    "--audit": {
        "choices": _SCOPES,
        "default": "batch",
        "help": "what the audit entry counts",
    },
    "--plain-file": {
        "action": "store_true",
        "help": "write one file instead of a folder",
    },
    "--reset-fact": {
        "action": "store_true",
        "help": "drop the fact and create it again, empty",
    },
    "--editions": {
        "action": "store_true",
        "help": "replace months without disturbing readers",
    },
    "--restate": {
        "action": "store_true",
        "help": "also merge batches that were merged before",
    },
    "--clear-first": {
        "action": "store_true",
        "help": "delete each pickup month before appending",
    },
    "--keep": {"type": int, "default": 6, "help": "how many calendar months to keep"},
    "--grace-hours": {
        "type": float,
        "default": 24,
        "help": "the longest that a reader runs",
    },
    "--max-files": {"type": int, "help": "the most files to take into one micro-batch"},
    "--every": {"help": "keep running and look this often, such as '1 minute'"},
}


@dataclass
class CommandContext:
    """The session, parsed arguments and lazily created resources for one command invocation."""

    spark: SparkSession
    args: argparse.Namespace

    @cached_property
    def warehouse(self) -> Warehouse:
        args = self.args
        return Warehouse(
            self.spark, args.warehouse, prefix=args.prefix, mart_by=args.mart_by
        )

    @cached_property
    def landing(self) -> MonthlyFiles:
        return MonthlyFiles(self.spark, self.args.landing)

    @cached_property
    def target(self) -> MonthlyFiles:
        return MonthlyFiles(self.spark, self.args.target)

    @cached_property
    def run_id(self) -> str:
        return self.args.run_id or f"manual_{datetime.now(UTC):%Y-%m-%dT%H:%M:%S.%f}"
