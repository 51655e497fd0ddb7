import pytest

from edgewise.plans.fraud import jobs
from tests.helpers import assert_matches_oracle, data_dir

ORACLE_QUERIES = [
    "graph_sql_query",
    "label_counts",
    "relationship_type_counts",
    "fraud_flag_distribution",
    "identifier_hub_degrees",
    "flag_fraud_users",
    "link_shared_card",
    "link_shared_ids",
    "shared_identifier_pairs",
    "project_subgraph",
    "resolve_entities",
    "propagate_risk",
    "risk_uplift",
    "community_size_report",
    "flagged_flow_share",
    "new_risk_volume_share",
    "entity_profiles",
    "p2p_pair_totals",
    "top_counterparties_per_account",
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ORACLE_QUERIES)
def test_matches_oracle(spark, data_root, folder, name):
    src = data_dir(data_root, folder)
    assert_matches_oracle(getattr(jobs, name)(spark, src), src, name)
