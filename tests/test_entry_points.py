"""Report-set jobs save their tables; the command-line runner runs a job and saves its result."""

from cardlake import __main__ as cli
from cardlake.plans import reports


def test_report_sets_save_each_table(spark, sf001, warehouse):
    card = reports.card_analysis_reports(spark, sf001, warehouse)
    loan = reports.loan_analysis_reports(spark, sf001, warehouse)
    for name in ["transaction_types", "top_states", "top_customers", "distinct_transaction_types",
                 "distinct_states", "self_employed_approval", "married_male_rejection", "top_months",
                 "top_healthcare_branches"]:
        assert warehouse.read(f"reports/{name}") is not None, name
    assert warehouse.read("reports/top_states").count() == card.where("report = 'top_states'").count()
    assert {r.group_label for r in loan.where("report = 'self_employed_approval'").collect()} == \
        {"approved", "not_approved", "approval_pct"}


def test_command_line_runner_saves_result(spark, sf001, tmp_path):
    out = str(tmp_path / "top_months")
    cli.main(["plans.analytics:top_months_job", sf001, "--save", out])
    saved = spark.read.parquet(out)
    assert saved.count() == 3 and saved.columns == ["rank", "YEAR_MONTH", "month_label", "transaction_count"]
