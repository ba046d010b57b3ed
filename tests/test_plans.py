"""Plan shape: no Python evaluation, no nested-loop or cartesian joins, filters reach the scan."""

from repopulse.plans import reports


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan_is_jvm_only_without_cross_joins(spark, sf001):
    for job in (reports.activity_report_weekly, reports.report_by_repo, reports.activity_report_dense):
        plan = _plan(job(spark, sf001))
        for node in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
            assert node not in plan, (job.__name__, node)


def test_commit_cutoff_is_pushed_into_the_scan(spark, sf001):
    plan = _plan(reports.activity_report_weekly(spark, sf001))
    assert "PushedFilters: [IsNotNull(author_date), GreaterThanOrEqual(author_date" in plan
