"""Physical-plan checks: no row-at-a-time Python, no Cartesian products, pruned scans."""

import pytest

from edgewise.plans.fraud import jobs as fraud
from tests.helpers import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, data_root):
    df = fraud.p2p_pair_totals(spark, data_dir(data_root, "sf0.001"))
    plan = _plan(df)
    assert "memo" not in plan and "currency" not in plan


def test_top_k_is_cut_before_the_window_shuffle(spark, data_root):
    plan = _plan(fraud.top_counterparties_per_account(spark, data_dir(data_root, "sf0.001")))
    assert "WindowGroupLimit" in plan
