"""Physical-plan properties the jobs rely on at scale."""

from marketlake.operators import orders
from marketlake.plans import analysis, inputs


def _plan(df, capsys):
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_login_scan_reads_only_needed_columns(spark, sf0001, capsys):
    plan = _plan(analysis.user_days(spark, sf0001), capsys)
    assert "ReadSchema: struct<usr:string,login_time:timestamp>" in plan


def test_wide_orders_read_each_source_table_from_its_own_partition(spark, sf0001, capsys):
    db, catalog = inputs.change_tables(spark, sf0001)
    plan = _plan(orders.order_wide(db, catalog, "2024-03-04"), capsys)
    scans = [line for line in plan.splitlines() if line.startswith("PartitionFilters:")]
    assert scans and all("table#" in line and " = " in line for line in scans)
    assert "json" not in plan.lower()
