"""Declared schemas of the source tables and the published reports."""

from __future__ import annotations

from pyspark.sql import types as T

PLANS = T.StructType([
    T.StructField("plan_id", T.LongType(), False),
    T.StructField("plan_name", T.StringType(), False),
    T.StructField("monthly_price", T.IntegerType(), False),
])

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType(), False),
    T.StructField("signup_month", T.DateType(), False),
    T.StructField("acquisition_channel", T.StringType(), False),
    T.StructField("initial_plan_id", T.LongType(), False),
])

CUSTOMER_MONTH = T.StructType([
    T.StructField("customer_id", T.LongType(), False),
    T.StructField("month", T.DateType(), False),
    T.StructField("plan_id", T.LongType(), True),
    T.StructField("mrr", T.IntegerType(), False),
])

ACQUISITION_COST = T.StructType([
    T.StructField("customer_id", T.LongType(), False),
    T.StructField("acquisition_channel", T.StringType(), False),
    T.StructField("signup_month", T.DateType(), False),
    T.StructField("cac", T.DecimalType(12, 2), False),
])

CUSTOMER_MONTH_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType(), False),
    T.StructField("customer_id", T.LongType(), False),
    T.StructField("month", T.DateType(), False),
    T.StructField("plan_id", T.LongType(), True),
    T.StructField("mrr", T.IntegerType(), True),
    T.StructField("op", T.StringType(), False),
    T.StructField("loaded_at", T.TimestampType(), False),
])

CHANGE_REASONS = T.StructType([
    T.StructField("change_id", T.LongType(), False),
    T.StructField("reason", T.StringType(), True),
])

# Source files delivered as text: each line's fields in the order of its table's columns.
IMPORT_LINES = T.StructType([
    T.StructField("line_id", T.LongType(), False),
    T.StructField("table_name", T.StringType(), False),
    *(T.StructField(f"value_{i}", T.StringType(), True) for i in range(1, 5)),
])

# The four tables the project ingests, in load order.
SOURCE_TABLES = {
    "plans": PLANS,
    "customers": CUSTOMERS,
    "customer_month": CUSTOMER_MONTH,
    "acquisition_cost": ACQUISITION_COST,
}

ALL_TABLES = dict(SOURCE_TABLES, customer_month_changes=CUSTOMER_MONTH_CHANGES,
                  change_reasons=CHANGE_REASONS, import_lines=IMPORT_LINES)

# Keys declared on the raw tables; acquisition_cost has none.
TABLE_KEYS = {
    "plans": ["plan_id"],
    "customers": ["customer_id"],
    "customer_month": ["customer_id", "month"],
}

# Columns that may hold NULL; every other source column is required.
NULLABLE_COLUMNS = {("customer_month", "plan_id")}

MRR_BRIDGE = T.StructType([
    T.StructField("month_start", T.DateType()),
    T.StructField("active_customers", T.LongType()),
    T.StructField("beginning_mrr", T.LongType()),
    T.StructField("new_mrr", T.LongType()),
    T.StructField("expansion_mrr", T.LongType()),
    T.StructField("contraction_mrr", T.LongType()),
    T.StructField("churned_mrr", T.LongType()),
    T.StructField("ending_mrr", T.LongType()),
    T.StructField("calculated_ending_mrr", T.LongType()),
    T.StructField("bridge_diff", T.LongType()),
])

MONTHLY_RETENTION = T.StructType([
    T.StructField("month_start", T.DateType()),
    T.StructField("existing_customers", T.LongType()),
    T.StructField("retained_customers", T.LongType()),
    T.StructField("logo_retention_rate", T.DoubleType()),
    T.StructField("beginning_mrr_existing", T.LongType()),
    T.StructField("expansion_mrr_existing", T.LongType()),
    T.StructField("contraction_mrr_existing", T.LongType()),
    T.StructField("churned_mrr_existing", T.LongType()),
    T.StructField("grr", T.DoubleType()),
    T.StructField("nrr", T.DoubleType()),
])

GROWTH_EFFICIENCY = T.StructType([
    T.StructField("month_start", T.DateType()),
    T.StructField("marketing_spend", T.DecimalType(22, 2)),
    T.StructField("new_customers", T.LongType()),
    T.StructField("active_customers", T.LongType()),
    T.StructField("beginning_active_customers", T.LongType()),
    T.StructField("churned_customers", T.LongType()),
    T.StructField("total_mrr", T.LongType()),
    T.StructField("cac", T.DecimalType(38, 2)),
    T.StructField("arpu", T.DecimalType(38, 2)),
    T.StructField("churn_rate", T.DecimalType(38, 4)),
    T.StructField("ltv", T.DecimalType(38, 2)),
    T.StructField("ltv_cac_ratio", T.DecimalType(38, 2)),
])

REPORT_SCHEMAS = {
    "mrr_bridge": MRR_BRIDGE,
    "monthly_retention": MONTHLY_RETENTION,
    "growth_efficiency": GROWTH_EFFICIENCY,
}


def same_columns(actual: T.StructType, declared: T.StructType) -> bool:
    """Names, order and types agree; nullability is not compared."""
    return [(f.name, f.dataType) for f in actual.fields] == \
        [(f.name, f.dataType) for f in declared.fields]
