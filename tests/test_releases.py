"""A warehouse with editions, whose months change under running readers."""

from __future__ import annotations

import shutil
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest

from farehouse.errors import ConfigurationError, StorageError
from farehouse.plans import loads
from farehouse.plans.labels import update_labels
from farehouse.plans.maintenance import expire_months
from farehouse.plans.setup import create_warehouse
from farehouse.sources.releases import MART, Release
from tests.builders import (
    FEB,
    JAN,
    MAR,
    collect_sorted_column,
    make_df,
    write_landing_file,
    local_path,
    raw_trip,
    trip,
)
from tests.stopping import stopping_at


@pytest.fixture
def released(warehouse):
    create_warehouse(warehouse, editions=True)
    return warehouse


def get_trip_counts(release: Release) -> tuple[int, int]:
    """Return the release's trip counts in the fact table and the mart."""
    return release.fact().count(), sum(
        row.total_trips for row in release.mart().collect()
    )


def test_reader_sees_consistent_snapshot_during_reload(
    released, open_warehouse, landing
):
    write_landing_file(landing, JAN, [raw_trip()] * 2)
    loads.run_month(released, landing, JAN, "first")
    reader = open_warehouse()
    pre_reload_df = reader.fact.read()
    observed_counts = [get_trip_counts(reader.releases.current())]

    write_landing_file(landing, JAN, [raw_trip()] * 7)
    with ThreadPoolExecutor() as pool:
        reload_future = pool.submit(loads.run_month, released, landing, JAN, "second")
        while not reload_future.done():
            observed_counts.append(get_trip_counts(reader.releases.current()))
        reload_future.result()
    observed_counts.append(get_trip_counts(reader.releases.current()))

    assert set(observed_counts) == {(2, 2), (7, 7)} and observed_counts == sorted(
        observed_counts
    )
    assert (pre_reload_df.count(), reader.fact.row_counts()) == (2, {JAN: 7})
    assert released.spark.table(released.fact.name).count() == 7
    assert collect_sorted_column(released.load_log.read(), "rows_loaded") == [2, 7]
    assert loads.resume(released, landing, "third") == {JAN: "skipped"}


def test_swap_is_atomic_and_can_be_rolled_back(spark, released):
    releases = released.releases
    releases.swap(make_df(spark, [*[trip(JAN)] * 8, trip(FEB)]), [JAN, FEB])
    old_release = releases.current()
    corrected_df = make_df(spark, [trip(JAN), trip(MAR)])
    for table, method in (
        (releases.tables[MART], "replace"),
        (releases.log, "append_atomically"),
    ):
        with stopping_at(table, method):
            releases.swap(corrected_df, [JAN, MAR])
        assert releases.current() == old_release

    releases.swap(corrected_df, [JAN, MAR])
    assert releases.unused_folders() == []
    assert (get_trip_counts(old_release), get_trip_counts(releases.current())) == (
        (9, 9),
        (3, 3),
    )

    assert releases.numbered(1) == old_release
    assert releases.commit(old_release) == 3
    unused_folders = [
        local_path(folder) for folder in releases.unused_folders(grace=timedelta(0))
    ]
    assert len(unused_folders) == 8
    for folder in unused_folders:
        shutil.rmtree(folder)
    assert get_trip_counts(releases.current()) == (10, 10)
    with pytest.raises(StorageError, match="no longer stored"):
        releases.commit(releases.numbered(2))


def test_label_update_and_expiry_create_new_releases(spark, released):
    released.fact.overwrite(make_df(spark, [trip(JAN), trip(FEB)]))
    old_release = released.releases.current()
    vendors_df = released.vendors.read()
    renamed_df = vendors_df.selectExpr("vendor_id", "'Renamed' AS vendor_name")
    update_labels(released, renamed_df, released.payment_types.read())
    expire_months(released.fact, keep=1)
    assert collect_sorted_column(released.mart.read(), "vendor_name") == ["Renamed"] * 2
    assert (
        get_trip_counts(old_release),
        get_trip_counts(released.releases.current()),
    ) == ((2, 2), (1, 2))


def test_unversioned_warehouse_rejects_release_operations(seeded):
    with pytest.raises(ConfigurationError, match="new warehouse"):
        seeded.keep_editions()
    with pytest.raises(ConfigurationError, match="with editions"):
        seeded.releases.current()
