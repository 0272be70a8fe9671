"""Data-quality checks: each constraint becomes a query returning its violations.

Spark's file tables do not enforce keys or NOT NULL, so the pipeline runs these
before writing and stops on null or conflicting keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrlens import schemas
from mrrlens.functions.expressions import add_months


def required_columns(table: str) -> list[str]:
    return [f.name for f in schemas.ALL_TABLES[table].fields
            if (table, f.name) not in schemas.NULLABLE_COLUMNS]


def null_counts(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """(table_name, column_name, null_rows) for each column, zero counts included.

    One scan and one single-row aggregate per table, then ``unpivot``.
    """
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return (counts.unpivot([], columns, "column_name", "null_rows")
            .select(F.lit(table).alias("table_name"), "column_name",
                    F.col("null_rows").cast("bigint")))


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """Null counts of every required column of the four source tables."""
    parts = [null_counts(tables[t], t, required_columns(t)) for t in schemas.SOURCE_TABLES]
    return reduce(DataFrame.unionByName, parts)


def key_profile(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: rows and distinct rows (NULLs equal), keeping keys seen twice or NULL.

    Identical rows are collapsed by a map-side partial aggregate first, so a
    key with many copies never reaches one task as raw rows.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_key = per_row.groupBy(*keys).agg(F.sum("copies").alias("rows"),
                                         F.count(F.lit(1)).alias("distinct_rows"))
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    return per_key.filter((F.col("rows") > 1) | any_null)


def check_primary_key(plans: DataFrame, customers: DataFrame) -> DataFrame:
    """Plan and customer key values that are NULL or appear on several rows."""
    parts = []
    for table, df in (("plans", plans), ("customers", customers)):
        key = schemas.TABLE_KEYS[table][0]
        parts.append(key_profile(df, [key]).select(
            F.lit(table).alias("table_name"), F.col(key).cast("bigint").alias("key_value"),
            "rows", "distinct_rows"))
    return reduce(DataFrame.unionByName, parts)


def check_grain(customer_month: DataFrame) -> DataFrame:
    """Customer-months holding more than one snapshot row."""
    return (key_profile(customer_month, ["customer_id", "month"])
            .filter(F.col("rows") > 1)
            .select("customer_id", "month", "rows", "distinct_rows"))


def check_bridge(bridge: DataFrame) -> DataFrame:
    """Bridge months that do not reconcile."""
    return (bridge.filter(F.col("bridge_diff") != 0)
            .select("month_start", "beginning_mrr", "ending_mrr", "calculated_ending_mrr",
                    "bridge_diff"))


def check_total(customers: DataFrame) -> DataFrame:
    """Control total: signups booked per month add up to the distinct customers."""
    booked = customers.groupBy("signup_month").agg(F.count(F.lit(1)).alias("signups"))
    actual = booked.agg(F.coalesce(F.sum("signups"), F.lit(0)).cast("bigint").alias("actual"))
    expected = customers.agg(F.count_distinct("customer_id").alias("expected"))
    # Two single-row aggregates side by side; the second is a scalar subquery.
    return (actual.select(expected.scalar().cast("bigint").alias("expected"), "actual")
            .withColumn("difference", F.col("actual") - F.col("expected"))
            .withColumn("matches", F.col("difference") == 0))


# Lifecycle rules, in the order they are tested.
LIFECYCLE_RULES = ("first_not_at_signup", "skipped_month", "row_after_cancel", "open_end",
                   "plan_mrr_mismatch")


def check_lifecycle(history: DataFrame, customers: DataFrame, latest=None) -> DataFrame:
    """(customer_id, month, rule) for each customer history breaking the lifecycle.

    ``history`` is the distinct snapshot with previous/next-row columns (see
    ``histories.row_history``). ``latest`` is the latest snapshot month as a
    column, best a scalar subquery over the raw month column
    (``histories.latest_month``); by default it is taken from ``history``.
    """
    if latest is None:
        latest = history.agg(F.max("month")).scalar()
    signup = customers.dropDuplicates(["customer_id"]).select("customer_id", "signup_month")
    h = history.join(signup, "customer_id", "left")
    prev_month, prev_mrr = F.col("prev_month"), F.col("prev_mrr_raw")
    prev_plan = F.col("prev_plan_id")
    mrr, plan = F.col("mrr"), F.col("plan_id")
    rules = {
        "first_not_at_signup": prev_month.isNull() & F.col("signup_month").isNotNull()
        & (F.col("month") != F.col("signup_month")),
        "skipped_month": prev_month.isNotNull() & (prev_month < add_months("month", -1))
        & (prev_mrr != 0),
        "row_after_cancel": prev_month.isNotNull() & (prev_mrr == 0) & prev_plan.isNull(),
        "open_end": F.col("next_month").isNull() & (mrr > 0) & (F.col("month") < latest),
        "plan_mrr_mismatch": (plan.isNull() & (mrr != 0)) | ((mrr == 0) & plan.isNotNull()),
    }
    # Evaluate each rule into its own column first: the latest month is a
    # subquery, which may not appear inside the array filter below.
    h = h.withColumns({f"_{name}": cond for name, cond in rules.items()})
    flagged = F.filter(F.array(*[F.when(F.col(f"_{name}"), F.lit(name)) for name in rules]),
                       lambda r: r.isNotNull())
    # history is unique per (customer_id, month) and each rule is named once,
    # so the triples are already distinct.
    return h.select("customer_id", "month", F.explode(flagged).alias("rule"))




# Input validation: per table, rule and column, with the offending rows.
#
# Each keyed table is profiled once: the rows of keys that occur more than once,
# grouped on every column with their copy counts (a map-side-combined aggregate,
# so copies collapse before the shuffle). Conflicting keys, repeat counts and the quarantined rows all
# come from that profile; the raw table is only scanned again for NULLs.

KEY_TABLES = ("plans", "customers", "customer_month")


def row_profile(df: DataFrame) -> DataFrame:
    """Distinct rows (NULLs equal) with ``_copies``, their number of occurrences."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))


def repeated_key_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """The part of ``row_profile`` that can break a rule: rows whose key (NULLs equal) occurs more than once."""
    several = (df.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.count(F.lit(1)).alias("_rows"))
               .filter("_rows > 1"))
    return row_profile(df.join(several, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], "left_semi"))


def conflicting_keys(profile: DataFrame, keys: list[str]) -> DataFrame:
    """Keys carrying two or more different rows, with their total row count."""
    return (profile.groupBy(*keys)
            .agg(F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_versions"))
            .filter(F.col("_versions") > 1))


def validation_counts(tables: dict[str, DataFrame],
                      profiles: dict[str, DataFrame] | None = None) -> DataFrame:
    """Violations per (table_name, rule, column_name), zero counts included.

    not_null: rows with a NULL in a required column; duplicate_key: every row
    of a key carrying differing rows; repeated_row: copies beyond the first.
    """
    profiles = profiles or {t: repeated_key_rows(tables[t], schemas.TABLE_KEYS[t]) for t in KEY_TABLES}
    parts = [null_counts(tables[t], t, required_columns(t))
             .select("table_name", F.lit("not_null").alias("rule"), "column_name",
                     F.col("null_rows").alias("violations"))
             for t in schemas.SOURCE_TABLES]
    for t in KEY_TABLES:
        keys = schemas.TABLE_KEYS[t]
        dup = conflicting_keys(profiles[t], keys).agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("violations"))
        parts.append(dup.select(F.lit(t).alias("table_name"), F.lit("duplicate_key").alias("rule"),
                                F.lit(",".join(keys)).alias("column_name"), "violations"))
        copies = profiles[t].agg(
            F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("bigint").alias("violations"))
        parts.append(copies.select(F.lit(t).alias("table_name"),
                                   F.lit("repeated_row").alias("rule"),
                                   F.lit("").alias("column_name"), "violations"))
    return reduce(DataFrame.unionByName, parts)


def _repeat(profile: DataFrame, first_copy: int) -> DataFrame:
    """Each profiled row repeated for its copies numbered ``first_copy`` and up."""
    return (profile.filter(F.col("_copies") >= first_copy)
            .withColumn("_copy", F.explode(F.sequence(F.lit(first_copy), F.col("_copies")))))


def quarantine_rows(tables: dict[str, DataFrame],
                    profiles: dict[str, DataFrame] | None = None) -> DataFrame:
    """Each offending row as JSON, tagged with table, rule and column."""
    profiles = profiles or {t: repeated_key_rows(tables[t], schemas.TABLE_KEYS[t]) for t in KEY_TABLES}
    parts = []
    for t in schemas.SOURCE_TABLES:
        df = tables[t]
        payload = F.to_json(F.struct(*df.columns))
        for c in required_columns(t):
            parts.append(df.filter(F.col(c).isNull()).select(
                F.lit(t).alias("table_name"), F.lit("not_null").alias("rule"),
                F.lit(c).alias("column_name"), payload.alias("row_json")))
    for t in KEY_TABLES:
        profile, keys = profiles[t], schemas.TABLE_KEYS[t]
        payload = F.to_json(F.struct(*tables[t].columns))
        bad = conflicting_keys(profile, keys).select(*keys)
        # Keys are matched NULL-safely: a NULL key is one group like any other.
        offending = profile.join(bad, [profile[k].eqNullSafe(bad[k]) for k in keys], "left_semi")
        parts.append(_repeat(offending, 1).select(
            F.lit(t).alias("table_name"), F.lit("duplicate_key").alias("rule"),
            F.lit(",".join(keys)).alias("column_name"), payload.alias("row_json")))
        parts.append(_repeat(profile, 2).select(
            F.lit(t).alias("table_name"), F.lit("repeated_row").alias("rule"),
            F.lit("").alias("column_name"), payload.alias("row_json")))
    return reduce(DataFrame.unionByName, parts)


def blocking(counts: DataFrame) -> DataFrame:
    """The violations that must stop a load: NULL keys and conflicting keys."""
    key_columns = [(t, k) for t, ks in schemas.TABLE_KEYS.items() for k in ks]
    null_key = reduce(lambda a, b: a | b,
                      [(F.col("table_name") == t) & (F.col("column_name") == k)
                       for t, k in key_columns])
    return counts.filter(((F.col("rule") == "duplicate_key")
                          | ((F.col("rule") == "not_null") & null_key))
                         & (F.col("violations") > 0))


def check_types(strings: DataFrame, schema) -> DataFrame:
    """Values that do not parse as their declared type, from columns read as text.

    One row per offending (column, value) with the number of rows holding it;
    an empty field is NULL, not a bad value.
    """
    parts = []
    for f in schema.fields:
        value = F.col(f.name)
        bad = strings.filter(value.isNotNull() & value.try_cast(f.dataType).isNull())
        parts.append(bad.groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(f.name).alias("column_name"),
                             F.lit(f.dataType.simpleString()).alias("declared_type"),
                             "value", "rows"))
    return reduce(DataFrame.unionByName, parts)
