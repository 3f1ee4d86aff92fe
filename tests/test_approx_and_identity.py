"""Approximate aggregates stay within their rank and count bounds; identity
stitching and stitched medians equal a plain union-find over the same rows."""

from __future__ import annotations

import statistics
from collections import defaultdict

import pytest

from reelscope import jobs
from tests.compare import duck

LATEST = (
    "SELECT username, model_stage_name, views FROM (SELECT *, row_number() OVER (PARTITION BY post_id "
    "ORDER BY scrape_date DESC NULLS FIRST, row_key DESC) AS rn FROM snapshots WHERE post_id IS NOT NULL) WHERE rn = 1"
)


def _groups(data_dir, key):
    _, rows = duck(data_dir, LATEST)
    groups = defaultdict(list)
    for username, model, views in rows:
        k = username if key == "username" else model
        if views is not None:
            groups[k].append(views)
        else:
            groups.setdefault(k, [])
    return groups


def _rank_ok(values, got, q):
    n = len(values)
    if n == 0:
        return got is None
    ordered = sorted(values)
    ranks = [i + 1 for i, v in enumerate(ordered) if v == got]
    return any(abs(r - q * n) <= max(1, 0.01 * n) for r in ranks)


@pytest.fixture(params=["sf_medium", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_account_median_rank_bound(spark, data_dir):
    groups = _groups(data_dir, "username")
    got = {r.username: r.approx_median for r in jobs.approx_account_median(spark, data_dir).collect()}
    assert set(got) == set(groups)
    for k, values in groups.items():
        assert _rank_ok(values, got[k], 0.5), k


def test_approx_quantiles_rank_bound(spark, data_dir):
    groups = _groups(data_dir, "model")
    got = {r.model: r for r in jobs.approx_views_quantiles_by_model(spark, data_dir).collect()}
    assert set(got) == set(groups)
    for k, values in groups.items():
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(values, got[k][col], q), (k, col)


def test_approx_distinct_posts_bound(spark, data_dir):
    _, rows = duck(data_dir, "SELECT model_stage_name, count(DISTINCT post_id) FROM snapshots GROUP BY 1")
    exact = dict(rows)
    got = {r.model: r.est_posts for r in jobs.approx_distinct_posts_by_model(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= max(2, 0.05 * n), k


def _union_find(data_dir):
    _, rows = duck(data_dir, "SELECT DISTINCT username, user_id FROM snapshots WHERE username IS NOT NULL")
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for username, uid in rows:
        find(("u", username))
        if uid is not None:
            a, b = find(("u", username)), find(("i", uid))
            if a != b:
                parent[a] = b
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    out = {}
    for nodes in members.values():
        ids = [n[1] for n in nodes if n[0] == "i"]
        handles = [n[1] for n in nodes if n[0] == "u"]
        for h in handles:
            out[h] = (min(ids) if ids else None, len(handles))
    return out


def test_identity_equals_union_find(spark, data_dir):
    expected = _union_find(data_dir)
    got = {r.username: (r.cluster_id, r.cluster_size) for r in jobs.account_identity_resolution(spark, data_dir).collect()}
    assert got == expected


def test_stitched_median_equals_brute_force(spark, data_dir):
    clusters = _union_find(data_dir)
    groups = _groups(data_dir, "username")
    pooled = defaultdict(list)
    for h, values in groups.items():
        if h is None:
            continue
        cid = clusters[h][0]
        pooled[("id", cid) if cid is not None else ("handle", h)].extend(values)
    got = {r.username: (r.cluster_id, r.stitched_median) for r in jobs.stitched_account_median(spark, data_dir).collect()}
    assert set(got) == {h for h in groups if h is not None}
    for h, (cid, med) in got.items():
        key = ("id", cid) if cid is not None else ("handle", h)
        values = pooled[key]
        expected = statistics.median(values) if values else None
        assert cid == clusters[h][0]
        assert (med is None and expected is None) or abs(med - expected) < 1e-9, h
