"""Tests for jobs that produce generated IDs, timestamps or estimates.

Deterministic output is compared with reference SQL; the rest is checked against invariants.
"""

import itertools
import math
import random
import re
import unicodedata
import uuid

import pytest

from finmart.plans import dimensions
from finmart.quality.client_names import client_name_groups
from tests.helpers import rows_of

LABEL_DIMENSIONS = [
    dimensions.dim_client,
    dimensions.dim_business_unit,
    dimensions.dim_contract_type,
    dimensions.dim_category,
    dimensions.dim_expense_type,
    dimensions.dim_cost_center,
    dimensions.dim_status,
    dimensions.dim_budget_type,
]


@pytest.fixture(params=["given", "large"])
def estimated_dir(request, data_dir, sample_data):
    """Return the given dataset directory, or one large enough that sketch counts are approximate."""
    return str(sample_data / "sf0.1") if request.param == "large" else data_dir


def group_clients_pairwise(clients):
    def is_fuzzy_match(a, b):
        a, b = sorted((a, b), key=len)
        prefix_len = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
        return len(a) >= 8 and b[prefix_len + 1 :] in (
            a[prefix_len:],
            a[prefix_len + 1 :],
        )

    normalized = {
        c: re.sub("[^a-z0-9]", "", unicodedata.normalize("NFD", c)) for c in clients
    }
    groups = {client: {client} for client in clients}
    for a, b in itertools.combinations(clients, 2):
        if normalized[a] == normalized[b] != "" or is_fuzzy_match(
            normalized[a], normalized[b]
        ):
            groups |= dict.fromkeys(merged_group := groups[a] | groups[b], merged_group)
    return sorted((client, min(group), len(group)) for client, group in groups.items())


def test_name_groups_match_brute_force_for_similar_long_and_short_names(spark):
    rng = random.Random(5)
    names = {"".join(rng.choices("ab", k=rng.randint(6, 13))) for _ in range(400)}
    names |= {"x" * n for n in range(60, 68)} | {
        "y" * 300 + suffix for suffix in ("", "z", "zzz")
    }
    names |= {"", "***", "---", "ç.a", "c a", "c\u0327a"}
    result_df = client_name_groups(spark.createDataFrame(zip(names), ["client"]))
    assert rows_of(result_df) == group_clients_pairwise(names)
