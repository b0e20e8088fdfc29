"""Tests that query plan size stays bounded on skewed data.

Large near-duplicate clusters and very frequent passages should add steps, not grow the plans.
"""

from __future__ import annotations

import random
import re

import pytest

from macroloom.llm import suffix_dedup
from macroloom.llm.jaccard_join import SimilarityConfig, near_duplicate_groups
from macroloom.llm.scratch import ScratchSpace
from macroloom.operators import components
from tests.helpers import plan_of
from tests.llm.corpus import create_documents_df, prose


@pytest.fixture
def at_scale(spark):
    """Return a session with automatic broadcast joins disabled, to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def plans(monkeypatch):
    """Capture the physical plan of every DataFrame that the test materializes or checkpoints."""
    captured_plans = []

    def spy_on(target, name):
        original = getattr(target, name)

        def wrapper(*args):
            captured_plans.append(plan_of(args[-1]))
            return original(*args)

        monkeypatch.setattr(target, name, wrapper)

    spy_on(ScratchSpace, "table")
    spy_on(ScratchSpace, "result")
    spy_on(components, "checkpointed")
    return captured_plans


def assert_plan_limits(plans, scans, shuffles):
    assert (
        max(len(re.findall("FileScan|Scan ExistingRDD", plan)) for plan in plans)
        <= scans
    )
    assert max(plan.count("Exchange ") for plan in plans) <= shuffles


def test_plan_size_is_bounded_for_multi_block_near_duplicate_cluster(at_scale, plans):
    base_text = prose(random.Random(0), 100)
    docs_df = create_documents_df(
        at_scale, [(doc_id, f"{base_text} {doc_id}") for doc_id in range(30)]
    )
    clusters_df = near_duplicate_groups(docs_df, SimilarityConfig(block_tokens=3000))
    assert [row.component_id for row in clusters_df.collect()] == [0] * 30
    assert_plan_limits(plans, scans=4, shuffles=9)


def test_plan_size_is_bounded_when_frequent_passage_is_repartitioned(
    at_scale, plans, monkeypatch
):
    monkeypatch.setattr(suffix_dedup, "MAX_SEGMENTS", 3)
    passage = prose(random.Random(0), 60)
    markers = "ABCDEFGHIJKL"
    docs_df = create_documents_df(
        at_scale, list(enumerate(marker + passage + marker for marker in markers))
    )
    deduplicated_rows = suffix_dedup.deduplicate_passages(docs_df, 100).collect()
    assert sorted(row.text for row in deduplicated_rows) == [
        2 * marker for marker in markers
    ]
    assert_plan_limits(plans, scans=3, shuffles=3)


def test_plan_size_is_bounded_for_connected_components_of_path_graph(at_scale, plans):
    edges_df = at_scale.range(8).selectExpr("id AS node", "id + 1 AS peer")
    assert dict(components.component_roots(edges_df).collect()) == dict.fromkeys(
        range(1, 9), 0
    )
    assert_plan_limits(plans, scans=2, shuffles=4)
