"""The nightly refresh: from a raw export and the request log to the next tables.

Each stage reads what the one before wrote, all under one folder that the caller
names, so a failed run can be inspected and later jobs know where to look:

* ``clean/``, ``quarantine.parquet``: the export without rows that break a rule
* ``tables/``: the clean tables with the whole log applied
* ``rejected.parquet``: requests that were refused, and why
* ``next_ids.parquet``: per table the lowest id that no row has ever had
* ``reports/``: reports rebuilt from the new tables
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentorloom.operators import reports
from mentorloom.operators.integrity import write_clean_snapshot
from mentorloom.operators.request_log import apply_change_requests, highest_ids
from mentorloom.schema import PLATFORM_TABLES
from mentorloom.sources.tables import Tables, table_path

REPORTS = {
    "user_dashboard": reports.user_dashboard,
    "course_analytics": reports.course_analytics,
    "platform_totals": reports.platform_totals,
}


def nightly_refresh(t: Tables, out: str, lowest_id: int | dict[str, int] = 1) -> DataFrame:
    """Refresh the tables in ``t`` into the new folder ``out`` and return, per table,
    ``rows_before`` (clean rows), ``rows_added`` and ``rows_removed`` by the log, and
    ``rows_after``.

    Inserted rows get ids above every id in the export, quarantined rows included,
    and not below ``lowest_id`` (for all tables or per table). Pass the last run's
    ``next_ids`` there and no id is used twice, even if its row was deleted since."""
    spark = t.spark
    before = write_clean_snapshot(t, out, mode="errorifexists").select("table_name", F.col("rows_clean").alias("rows_before"))

    clean = Tables.load(spark, f"{out}/clean", copies_removed=True)
    lowest = lowest_id if isinstance(lowest_id, dict) else dict.fromkeys(PLATFORM_TABLES, lowest_id)
    clean.highest_ids = {n: max(top, lowest.get(n, 1) - 1) for n, top in highest_ids(t).items()}
    log = t.change_requests
    result = apply_change_requests(clean, log)
    for name, df in result.tables.items():
        df.write.parquet(table_path(f"{out}/tables", name))
    result.outcomes.where("outcome = 'rejected'").write.parquet(f"{out}/rejected.parquet")
    last = log.agg(F.coalesce(F.max("seq"), F.lit(0)).alias("last"))
    tops = spark.createDataFrame(list(clean.highest_ids.items()), "table_name string, top long")
    tops.crossJoin(last).select("table_name", (F.col("top") + F.col("last") + 1).alias("next_id")).write.parquet(f"{out}/next_ids.parquet")

    refreshed = Tables.load(spark, f"{out}/tables", copies_removed=True)
    for name, report in REPORTS.items():
        report(refreshed).write.parquet(f"{out}/reports/{name}.parquet")

    moved = reduce(DataFrame.union, [df.agg(
        F.lit(name).alias("table_name"), F.count_if(F.col("_since") > 0).alias("rows_added"),
        F.count("_until").alias("rows_removed")) for name, df in result.changed.items()])
    return before.join(moved, "table_name").withColumn(
        "rows_after", F.col("rows_before") + F.col("rows_added") - F.col("rows_removed"))
