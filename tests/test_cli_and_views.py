"""The command-line runner and published views."""

from __future__ import annotations

from mrrlens.__main__ import job_names, main
from mrrlens.plans.refresh import publish_view


def test_every_job_is_listed_with_a_description(capsys):
    main(["--list"])
    out = capsys.readouterr().out.splitlines()
    assert len(out) == len(job_names()) >= 80
    assert all(len(line.split(None, 1)) == 2 for line in out)


def test_publish_view_as_session_view_and_table(spark, scratch):
    df = spark.createDataFrame([(1, "a")], "id int, v string")
    publish_view(spark, df, "report_demo")
    assert spark.table("report_demo").count() == 1
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS mart LOCATION '{scratch}/mart'")
    publish_view(spark, df, "mart.report_demo", root=scratch)
    assert spark.table("mart.report_demo").collect()[0].v == "a"
