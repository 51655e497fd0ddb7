"""Chains from risk accounts to flagged ones, against a search in plain Python."""

from edgewise.plans.fraud import core, jobs
from tests.helpers import data_dir


def _chains(flagged, links):
    """Smallest shortest chain to a flagged account for every account that has one."""
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b), near.setdefault(b, set()).add(a)
    found = {a: [a] for a in flagged}
    last = dict(found)
    while last:
        step = {}
        for a, chain in last.items():
            for b in near.get(a, ()):
                if b not in found:
                    step[b] = min(step.get(b, [b, float("inf")]), [b, *chain])
        found |= step
        last = step
    return {a: chain for a, chain in found.items() if len(chain) > 1}


def test_made_up_links(spark):
    links = [(1, 2), (2, 3), (3, 4), (4, 1), (4, 5), (5, 6), (2, 6), (7, 8)]
    flags = {3: True, 6: True}
    risk = spark.createDataFrame([(a, 1, flags.get(a, False), a < 7) for a in range(1, 9)], "account_id long, entity_id long, flagged boolean, at_risk boolean")
    edges = spark.createDataFrame(links, "source_id long, target_id long")
    got = {r["account_id"]: r["link_path"] for r in core.new_risk_evidence(risk, edges).collect()}
    assert got == _chains(flags, links)


def test_every_new_risk_account_is_explained(spark, data_root):
    src = data_dir(data_root, "sf0.01")
    rows = jobs.new_risk_evidence(spark, src).collect()
    links = [(r["source_id"], r["target_id"]) for r in jobs.link_edges(spark, src).collect()]
    flagged = [r["account_id"] for r in jobs.flag_fraud_users(spark, src).where("array_contains(labels, 'FlaggedUser')").collect()]
    assert {r["account_id"]: r["link_path"] for r in rows} == _chains(flagged, links)
    assert len(rows) == jobs.risk_uplift(spark, src).first()["new_risk_users"]
    assert all(r["flagged_id"] == r["link_path"][-1] for r in rows)
