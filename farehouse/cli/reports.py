"""Registry of checks, reports and models that can be run by name against a deployed warehouse."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from farehouse.errors import ConfigurationError
from farehouse.models import (
    fare_ranges,
    forecast,
    predictions,
    tariffs,
    unusual,
    zone_kinds,
)
from farehouse.models.zone_rank import rank_zones
from farehouse.months import Month
from farehouse.operators.revenue import compute_daily_revenue, with_labels
from farehouse.operators.validation import compute_validation_stats
from farehouse.quality import (
    layers,
    profiles,
    repeats,
    resends,
    sampling,
    timeliness,
    trips,
    volumes,
)
from farehouse.reports import revenue, routes, traffic
from farehouse.sources.monthly_files import MonthlyFiles
from farehouse.sources.warehouse import Warehouse
from farehouse.streaming.live_reports import LiveRevenue, LiveZoneDemand
from farehouse.streaming.repeat_monitor import DuplicateMonitor


@dataclass(frozen=True)
class ReportContext:
    """Report inputs. If `months` is set, files and trips are filtered to those batches."""

    warehouse: Warehouse
    landing: MonthlyFiles | None = None
    months: list[Month] | None = None

    @property
    def raw(self) -> DataFrame:
        return self._landing().read_declared(self.months)

    @property
    def listing(self) -> DataFrame:
        return self._landing().listing(self.months)

    @property
    def staging(self) -> DataFrame:
        return self.warehouse.staging.read(self.months)

    @property
    def fact(self) -> DataFrame:
        return self.warehouse.fact.read(self.months)

    @property
    def labels(self) -> tuple[DataFrame, DataFrame]:
        return self.warehouse.vendors.read(), self.warehouse.payment_types.read()

    @property
    def load_log(self) -> DataFrame:
        return self.warehouse.load_log.read()

    def _landing(self) -> MonthlyFiles:
        if self.landing is None:
            raise ConfigurationError(
                "this report reads raw files; name their folder with --raw"
            )
        return self.landing


REPORTS: Mapping[str, Callable[[ReportContext], DataFrame]] = {
    # Data quality checks on raw files.
    "validation": lambda ctx: compute_validation_stats(ctx.raw, ctx.listing),
    "rejected-revenue": lambda ctx: profiles.compute_rejected_revenue(ctx.raw),
    "column-profiles": lambda ctx: profiles.profile_columns(ctx.raw),
    "file-drift": lambda ctx: profiles.file_drift(ctx.raw),
    "amount-quantiles": lambda ctx: profiles.compute_amount_quantiles(ctx.raw),
    "distinct-trips": lambda ctx: repeats.deduplicate_trips(ctx.raw),
    # Data quality checks on loaded tables.
    "layer-differences": lambda ctx: layers.diff_layers(ctx.staging, ctx.fact),
    "cumulative-log": lambda ctx: layers.reconcile_audit_log(ctx.load_log, ctx.fact),
    "dimension-codes": lambda ctx: trips.check_dimension_codes(ctx.fact, *ctx.labels),
    "fare-totals": lambda ctx: trips.check_fare_totals(ctx.fact),
    "refunds": lambda ctx: trips.match_refunds(ctx.fact),
    "out-of-month": lambda ctx: trips.out_of_month_trips(ctx.fact),
    "completeness": lambda ctx: timeliness.estimate_month_completeness(ctx.fact),
    "vendor-gaps": lambda ctx: volumes.find_vendor_gaps(ctx.fact),
    "volume-alerts": lambda ctx: volumes.detect_volume_anomalies(ctx.fact),
    "repeated-revenue": lambda ctx: repeats.compute_deduplicated_revenue(ctx.fact),
    "resent-trips": lambda ctx: resends.link_resent_trips(ctx.fact),
    "audit-sample": lambda ctx: sampling.audit_sample(ctx.fact),
    # Revenue and traffic.
    "labelled-trips": lambda ctx: with_labels(ctx.fact, *ctx.labels),
    "daily-revenue": lambda ctx: compute_daily_revenue(ctx.fact, *ctx.labels),
    "revenue-rollup": lambda ctx: revenue.revenue_rollup(ctx.fact, *ctx.labels),
    "moving-totals": lambda ctx: revenue.compute_rolling_totals(ctx.fact),
    "vendor-shares": lambda ctx: revenue.compute_vendor_shares(ctx.fact),
    "top-routes": lambda ctx: routes.find_top_routes(ctx.fact),
    "frequent-routes": lambda ctx: routes.find_frequent_routes(ctx.fact),
    "route-durations": lambda ctx: routes.compute_duration_percentiles(ctx.fact),
    "hourly-flows": lambda ctx: traffic.compute_hourly_flows(ctx.fact),
    "peak-trips": lambda ctx: traffic.compute_peak_concurrency(ctx.fact),
    # Models.
    "fare-ranges": lambda ctx: fare_ranges.clip_fares(ctx.fact),
    "tariffs": lambda ctx: tariffs.fit_tariffs(ctx.fact),
    "expected-durations": lambda ctx: predictions.predict_durations(ctx.fact),
    "expected-tips": lambda ctx: predictions.predict_tips(ctx.fact),
    "revenue-forecast": lambda ctx: forecast.forecast_revenue(ctx.fact),
    "zone-ranks": lambda ctx: rank_zones(ctx.fact),
    "zone-kinds": lambda ctx: zone_kinds.cluster_zones(ctx.fact),
    "unusual-trips": lambda ctx: unusual.score_trips(ctx.fact),
    # Stored results of streaming queries.
    "live-revenue": lambda ctx: LiveRevenue(ctx.warehouse).read(),
    "live-zone-demand": lambda ctx: LiveZoneDemand(ctx.warehouse).read(),
    "live-repeats": lambda ctx: DuplicateMonitor(ctx.warehouse).read(),
}

LIVE_REPORTS = {
    "revenue": LiveRevenue,
    "zone-demand": LiveZoneDemand,
    "repeats": DuplicateMonitor,
}
