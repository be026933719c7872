"""Physical plans: pushdown, pruning, no Python evaluation, no cross products."""

import re

import pytest

from arealens.plans import collect, dashboard, facts, reports


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_year_filter_and_columns_reach_the_scan(spark, root):
    plan = plan_of(reports.income_snapshot(spark, root))
    assert "EqualTo(year_id,2022)" in plan
    scan = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "hs_grad_rate" not in scan and "pct_black" not in scan


def test_scale_range_is_one_subquery(spark, root):
    df = dashboard.view_heatmap(spark, root)
    df.collect()
    assert len(set(re.findall(r"subquery#(\d+)", plan_of(df)))) == 1
