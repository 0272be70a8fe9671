"""Data checks each find their planted violation (inputs made up for the tests)."""

from __future__ import annotations

from decimal import Decimal

from mrrlens import schemas
from mrrlens.operators import checks, dimensions
from tests.fixtures import PLANS, customers_df, m


def test_primary_key_separates_repeats_from_conflicts(spark):
    plans = spark.createDataFrame(PLANS + [(1, "Basic", 50), (2, "Plus+", 120)], schemas.PLANS)
    customers = customers_df(spark)
    customers = customers.unionByName(customers.filter("customer_id = 3"))
    got = {(r.table_name, r.key_value): (r.rows, r.distinct_rows)
           for r in checks.check_primary_key(plans, customers).collect()}
    assert got == {("plans", 1): (2, 1), ("plans", 2): (2, 2), ("customers", 3): (2, 1)}


def test_primary_key_reports_null_key(spark):
    customers = spark.createDataFrame([(None, m("2024-01"), "Referral", 1)],
                                      "customer_id bigint, signup_month date, "
                                      "acquisition_channel string, initial_plan_id bigint")
    got = checks.check_primary_key(spark.createDataFrame(PLANS, schemas.PLANS), customers).collect()
    assert [(r.table_name, r.key_value, r.rows) for r in got] == [("customers", None, 1)]


def test_not_null_counts_every_required_column(spark):
    tables = {
        "plans": spark.createDataFrame(PLANS, schemas.PLANS),
        "customers": spark.createDataFrame([(1, m("2024-01"), None, None)],
                                           "customer_id bigint, signup_month date, "
                                           "acquisition_channel string, initial_plan_id bigint"),
        "customer_month": spark.createDataFrame([(1, m("2024-01"), None, 0)],
                                                schemas.CUSTOMER_MONTH),
        "acquisition_cost": spark.createDataFrame(
            [(1, "Referral", m("2024-01"), None), (1, "Referral", m("2024-01"), Decimal("1.00"))],
            "customer_id bigint, acquisition_channel string, signup_month date, cac decimal(12,2)"),
    }
    got = {(r.table_name, r.column_name): r.null_rows
           for r in checks.check_not_null(tables).collect()}
    assert len(got) == 14
    assert got[("customers", "acquisition_channel")] == 1
    assert got[("customers", "initial_plan_id")] == 1
    assert got[("acquisition_cost", "cac")] == 1
    assert ("customer_month", "plan_id") not in got
    assert sum(got.values()) == 3


def test_control_total_catches_repeats(spark):
    customers = customers_df(spark)
    row = checks.check_total(customers.unionByName(customers.limit(1))).first()
    assert (row.expected, row.actual, row.difference, row.matches) == (6, 7, 1, False)
    assert checks.check_total(customers).first().matches


def test_validation_blocks_only_null_and_conflicting_keys(spark):
    cm = spark.createDataFrame([(1, m("2024-01"), 1, 50), (1, m("2024-01"), 1, 60),
                                (2, m("2024-01"), 1, 50), (2, m("2024-01"), 1, 50)],
                               schemas.CUSTOMER_MONTH)
    tables = {"plans": spark.createDataFrame(PLANS, schemas.PLANS),
              "customers": customers_df(spark), "customer_month": cm,
              "acquisition_cost": spark.createDataFrame([], schemas.ACQUISITION_COST)}
    counts = checks.validation_counts(tables)
    got = {(r.table_name, r.rule): r.violations for r in counts.collect()
           if r.rule != "not_null"}
    assert got[("customer_month", "duplicate_key")] == 2
    assert got[("customer_month", "repeated_row")] == 1
    blocking = checks.blocking(counts).collect()
    assert [(r.table_name, r.rule) for r in blocking] == [("customer_month", "duplicate_key")]
    assert checks.quarantine_rows(tables).count() == 3


def test_plan_names_resolve_after_normalisation(spark):
    plans = spark.createDataFrame([(1, "Premium", 100), (2, "Premium  ", 90),
                                   (3, "Stándard  Nordics", 50)], schemas.PLANS)
    res = {r.name_key: (r.plan_ids, r.is_ambiguous)
           for r in dimensions.plan_name_resolution(plans).collect()}
    assert res == {"premium": ([1, 2], True), "stándard nordics": ([3], False)}
    names = spark.createDataFrame([(" STÁNDARD nordics",), ("premium",), ("Gold",)],
                                  "plan_name string")
    got = {r.plan_name: r.plan_id for r in dimensions.with_plan_id(names, plans).collect()}
    assert got == {" STÁNDARD nordics": 3, "premium": None, "Gold": None}


def test_validation_profiles_only_repeated_keys(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (None, "c"), (None, "d"), (3, "e")],
                                 "id int, name string")
    found = checks.repeated_key_rows(rows, ["id"]).collect()
    assert {tuple(r) for r in found} == {(2, "b", 2), (None, "c", 1), (None, "d", 1)}
