"""Trip queries against their DuckDB reference SQL on the smallest and the odd data folders."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same_rows
from tripworks.plans import export, fares, flows, ingest, quality, routes

CASES = [
    (ingest.ingest_trips_job, ingest.INGEST_TRIPS_SQL),
    (ingest.ingest_zones_job, ingest.INGEST_ZONES_SQL),
    (ingest.republish_months_upsert_job, ingest.REPUBLISH_MONTHS_UPSERT_SQL),
    (ingest.reconcile_ingest_counts_job, ingest.RECONCILE_INGEST_COUNTS_SQL),
    (ingest.route_stats_refresh_months_job, ingest.ROUTE_STATS_REFRESH_MONTHS_SQL),
    (routes.route_stats_job, routes.ROUTE_STATS_SQL),
    (routes.route_stats_period_job, routes.ROUTE_STATS_PERIOD_SQL),
    (routes.dedupe_trips_job, routes.DEDUPE_TRIPS_SQL),
    (routes.top_routes_by_revenue_job, routes.TOP_ROUTES_BY_REVENUE_SQL),
    (routes.zone_monthly_pickups_job, routes.ZONE_MONTHLY_PICKUPS_SQL),
    (fares.enrich_fares_job, fares.ENRICH_FARES_SQL),
    (fares.enrich_fares_salted_job, fares.ENRICH_FARES_SQL),
    (fares.fare_rule_mix_job, fares.FARE_RULE_MIX_SQL),
    (fares.fare_extract_by_rule_job, fares.FARE_EXTRACT_BY_RULE_SQL),
    (fares.fare_extract_by_rule_salted_job, fares.FARE_EXTRACT_BY_RULE_SQL),
    (flows.build_route_dimension_job, flows.BUILD_ROUTE_DIMENSION_SQL),
    (flows.borough_flows_job, flows.BOROUGH_FLOWS_SQL),
    (flows.borough_flows_broadcast_job, flows.BOROUGH_FLOWS_SQL),
    (export.export_trips_csv_job, export.EXPORT_TRIPS_CSV_SQL),
    (export.export_trips_single_csv_job, export.EXPORT_TRIPS_CSV_SQL),
    (quality.validate_trips_job, quality.VALIDATE_TRIPS_SQL),
    (quality.quarantine_invalid_trips_job, quality.QUARANTINE_INVALID_TRIPS_SQL),
    (quality.stray_period_trips_job, quality.STRAY_PERIOD_TRIPS_SQL),
    (quality.duplicate_trip_groups_job, quality.DUPLICATE_TRIP_GROUPS_SQL),
    (quality.unknown_zone_trips_job, quality.UNKNOWN_ZONE_TRIPS_SQL),
    (quality.validate_zones_job, quality.VALIDATE_ZONES_SQL),
    (quality.diff_results_job, quality.DIFF_RESULTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    assert_same_rows(job(spark, folder), folder, sql)


def test_refresh_equals_full_recompute(spark, folder):
    """Refreshing only the changed months gives the statistics of the upserted trip table."""
    refreshed = ingest.route_stats_refresh_months_job(spark, folder)
    upserted = ingest.republish_months_upsert_job(spark, folder)
    full = routes.route_stats(upserted)
    assert refreshed.exceptAll(full).count() == 0
    assert full.exceptAll(refreshed).count() == 0


def test_key_skew_profile_matches_counts(spark, folder):
    """Top keys, shares and partitions agree with a brute-force count."""
    from tests.oracle import duck_rows
    got = fares.key_skew_profile_job(spark, folder).orderBy("rank").collect()
    counts, _ = duck_rows(folder, fares.KEY_SKEW_PROFILE_COUNTS_SQL)
    total = sum(n for _, n in counts)
    want = sorted(counts, key=lambda r: (-r[1], r[0]))[:10]
    assert [(r.fare_rule, r.row_count) for r in got] == want
    assert got[0].fare_rule == "STANDARD"
    for r in got:
        assert r.share == pytest.approx(r.row_count / total)
        assert 0 <= r.target_partition < 256


def test_schema_drift_report(spark, folder):
    rows = {(r.table_name, r.target_name, r.source_name): r for r in quality.schema_drift_report_job(spark, folder).collect()}
    assert rows[("raw_trips_late", "airport_fee", "Airport_fee")].status == "match"
    assert rows[("raw_trips_early", "passenger_count", "passenger_count")].source_type == "double"
    assert rows[("raw_trips_late", None, "dispatch_note")].status == "extra"
    assert rows[("raw_trips_late", None, "source_file")].status == "extra"
    assert all(r.status != "missing" for r in rows.values())
    assert all(r.source_name != "Airport_fee" or r.status == "match" for r in rows.values())


def test_pickup_zone_heavy_hitters_meet_their_bounds(spark, folder):
    """Every zone with at least 2% of trips is reported, none under 1%, counts within 0.5% of N."""
    from tests.oracle import duck_rows
    from tripworks.plans.oracle import TRIPS_CTE_SQL
    got = {r.PULocationID: r for r in routes.key_skew_profile_approx_job(spark, folder).collect()}
    true = dict(duck_rows(folder, "WITH" + TRIPS_CTE_SQL + " SELECT PULocationID, count(*) FROM trips "
                                  "WHERE PULocationID IS NOT NULL GROUP BY 1")[0])
    n = sum(true.values())
    assert {z for z, c in true.items() if c >= 0.02 * n} <= set(got)
    assert not {z for z, c in true.items() if c < 0.01 * n} & set(got)
    for z, r in got.items():
        assert abs(r.approx_rows - true[z]) <= 0.005 * n
        assert r.approx_share == pytest.approx(r.approx_rows / n)
