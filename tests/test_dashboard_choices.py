"""Dashboard measures for chosen regions and segments."""

from __future__ import annotations

from martlake.plans import jobs


def test_refresh_covers_only_the_choice(spark, small_dir):
    rows = jobs.dashboard_refresh(spark, small_dir, ["East", "West"], ["Consumer"]).collect()
    found = {(r.section, r.item, r.measure): r.value for r in rows}
    assert len(found) == len(rows)
    assert {i for s, i, _ in found if s == "revenue_by_region"} <= {"East", "West"}
    assert {i for s, i, _ in found if s == "customer_segment_counts"} == {"Consumer"}

    chosen = [r for r in jobs.slice_mart(spark, small_dir).collect()
              if r.region_name in ("East", "West") and r.customer_segment == "Consumer"]
    assert found["headline_kpis", "", "total_orders"] == len({r.order_id for r in chosen})
    returned = [r for r in jobs.fact_return(spark, small_dir).collect() if r.return_status == "Pending"]
    names = {r.region_key: r.region_name for r in jobs.dim_region(spark, small_dir).collect()}
    assert found["return_alerts", "", "pending_returns"] == sum(names[r.region_key] in ("East", "West") for r in returned)
