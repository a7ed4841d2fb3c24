"""End-to-end pipeline from export files to reports; each layer reads the previous layer's tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from dialmart.functions.dates import start_of_month
from dialmart.functions.measures import zero_if_null, sum_if, sum_amount
from dialmart.functions.sales import TENURE_BUCKETS
from dialmart.plans.incentives.commission import (
    commission_monthly,
    team_target_attainment,
)
from dialmart.plans.loads.exports import ExportLoader
from dialmart.plans.loads.upsert import RecordStore
from dialmart.plans.reports.executive import executive_overview_monthly
from dialmart.plans.roster.merge import roster_scd2_merge
from dialmart.plans.warehouse.activations import sales_activations
from dialmart.plans.warehouse.facts import fact_sales_daily
from dialmart.sources.warehouse import Warehouse

MERGED_INPUTS = {"sales_current": "sales_records", "agent_roster_scd": "roster_merged"}


def build_monthly_summary(
    fact: DataFrame, overview: DataFrame, commissions: DataFrame, teams: DataFrame
) -> DataFrame:
    """Combine the reports' key totals into one row for each month that appears in any report."""
    veteran_bucket, _ = TENURE_BUCKETS[-1]
    report_dfs = [
        fact.select(
            start_of_month("data_dt").alias("month"), "tenure_bucket", "total_loads"
        ),
        overview.filter("is_total").select("month", "activations", "new_revenue"),
        commissions.select("month", "commission"),
        teams.select(
            "month", (col("team_sales") >= col("team_target")).alias("on_target")
        ),
    ]
    by_month = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), report_dfs
    ).groupBy("month")
    return by_month.agg(
        count("total_loads").alias("fact_rows"),
        zero_if_null(F.sum("total_loads")).alias("fact_loads"),
        sum_if(col("tenure_bucket") == veteran_bucket, "total_loads").alias(
            "vet_loads"
        ),
        zero_if_null(F.sum("activations")).alias("activations"),
        sum_amount("new_revenue").alias("new_revenue"),
        sum_amount("commission").alias("commission"),
        count("on_target").alias("teams"),
        count_if("on_target").alias("teams_on_target"),
    )


def exports_to_reports(
    spark: SparkSession, source_dir: str, *, exports_dir: str | None = None, **options
) -> DataFrame:
    """Ingest new export files and roster changes, then rebuild the fact, commission and overview tables.

    Files in `exports_dir`, by default `<source_dir>/exports`, are loaded into `sales_raw` and
    upserted into `sales_records`; roster changes are merged into `roster_merged`. The reports are
    then rebuilt from those two tables. Every step is idempotent, so an interrupted run can be
    retried. Returns a monthly summary of the reports. Raises if a file fails header validation.
    """
    warehouse = Warehouse(spark, source_dir, **options)
    loader = ExportLoader(warehouse)
    store = RecordStore(warehouse)
    loader.load(exports_dir or f"{warehouse.source_dir}/exports").raise_if_refused()
    if (
        last_merged_id := store.table.notes().get("delivery", 0)
    ) < loader.ledger.last():
        store.merge(loader.rows(after=last_merged_id), delivery=loader.ledger.last())

    options["warehouse_dir"] = warehouse.location.uri
    roster_scd2_merge(spark, source_dir, **options)
    options["inputs"] = warehouse.inputs | MERGED_INPUTS
    sales_activations(spark, source_dir, **options)
    reports = (
        fact_sales_daily,
        executive_overview_monthly,
        commission_monthly,
        team_target_attainment,
    )
    return build_monthly_summary(
        *[report(spark, source_dir, **options) for report in reports]
    )
