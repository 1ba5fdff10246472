"""The risk tree against an exhaustive search in plain Python."""

import heapq

import numpy as np
import pytest

from riskframe.operators.risk_tree import TreeLimits, grow_tree
from riskframe.plans.scorecards import default_risk_tree


def plain_tree(rows, names, limits):
    """``rows`` are (label, {feature: value})."""
    p = sum(y for y, _ in rows) / len(rows)

    def strength(part):
        g, h = len(part) * p - sum(y for y, _ in part), len(part) * p * (1 - p)
        return max(abs(g) - limits.reg_alpha, 0.0) ** 2 / (h + limits.reg_lambda)

    def best(part):
        found = None
        for f in sorted(names):
            for t in sorted({x[f] for _, x in part if x[f] is not None}):
                for nulls in (True, False):
                    left = [r for r in part if (nulls if r[1][f] is None else r[1][f] <= t)]
                    right = [r for r in part if not (nulls if r[1][f] is None else r[1][f] <= t)]
                    if min(len(left), len(right)) * p * (1 - p) < limits.min_child_weight:
                        continue
                    gain = strength(left) + strength(right) - strength(part)
                    if gain > limits.min_split_gain and (found is None or gain > found[0] + 1e-12):
                        found = (gain, f, t, nulls, left, right)
        return found

    nodes, queue = {1: (rows, None)}, []

    def offer(k):
        s = best(nodes[k][0]) if k < 1 << limits.max_depth else None
        if s:
            heapq.heappush(queue, (-s[0], k, s[1:]))

    offer(1)
    leaves = 1
    while queue and leaves < limits.num_leaves:
        gain, k, (f, t, nulls, left, right) = heapq.heappop(queue)
        nodes[k] = (nodes[k][0], (f, t, nulls, -gain))
        nodes[2 * k], nodes[2 * k + 1] = (left, None), (right, None)
        leaves += 1
        offer(2 * k), offer(2 * k + 1)
    return {k: (*(s or (None,) * 4), len(part), sum(y for y, _ in part)) for k, (part, s) in nodes.items()}


def assert_same_tree(df, want):
    got = {r.node: (r.feature, r.threshold, r.nulls_left, r.gain, r.n, r.defaults) for r in df.collect()}
    assert got.keys() == want.keys()
    for k, v in got.items():
        assert (*v[:3], *v[4:]) == (*want[k][:3], *want[k][4:]), k
        assert v[3] == (None if want[k][3] is None else pytest.approx(want[k][3], rel=1e-9))


@pytest.mark.parametrize("limits", [TreeLimits(num_leaves=7, max_depth=4), TreeLimits(num_leaves=20, max_depth=3, reg_alpha=0.0)])
def test_equal_to_exhaustive_search(spark, limits):
    rng = np.random.default_rng(2)
    rows = []
    for i in range(260):
        x = {"b": float(rng.integers(6)), "a": None if rng.random() < 0.3 else float(rng.integers(5)), "odd name": round(float(rng.normal()), 1)}
        # Missing values of "a" are as risky as large ones, so they belong on the right.
        risk = 0.6 if x["a"] is None or x["a"] > 3 else 0.05 + 0.3 * (x["b"] > 2) * (x["odd name"] > 0)
        rows.append((int(rng.random() < risk), x))
    df = spark.createDataFrame([(y, x["b"], x["a"], x["odd name"]) for y, x in rows], "y int, b double, a double, `odd name` double")
    want = plain_tree(rows, ["b", "a", "odd name"], limits)
    assert want[1][:3] == ("a", 3.0, False)
    assert_same_tree(grow_tree(df, "y", ["b", "a", "odd name"], limits), want)


def test_nothing_to_split(spark):
    df = spark.createDataFrame([(0, 1.0), (0, None)], "y int, x double")
    assert [tuple(r) for r in grow_tree(df, "y", ["x"]).collect()] == [(1, None, None, None, None, 2, 0)]
    assert grow_tree(df.limit(0), "y", ["x"]).count() == 0


def test_groups_of_training_applicants(spark, smallest_dir):
    got = {r.node: r for r in default_risk_tree(spark, smallest_dir).collect()}
    for k, r in got.items():
        if r.feature is not None:
            assert got[2 * k].n + got[2 * k + 1].n == r.n and got[2 * k].defaults + got[2 * k + 1].defaults == r.defaults
    assert sum(r.feature is None for r in got.values()) <= 35
