"""Jobs without check SQL, checked against brute force over the smallest table set."""

import collections
import itertools

import numpy as np
import pytest

from encore import jobs

from .sqlcheck import duck


@pytest.fixture(scope="module")
def con(data_dir):
    return duck(f"{data_dir}/sf0.001")


def test_artist_rank_is_the_pagerank_fixed_point(spark, con, data_dir):
    owned = con.execute("""SELECT DISTINCT i.customer_id, al.artist_id FROM invoice i JOIN invoice_line l USING (invoice_id)
        JOIN track t USING (track_id) JOIN album al ON al.album_id = t.album_id
        WHERE i.customer_id IS NOT NULL AND al.artist_id IS NOT NULL""").fetchall()
    baskets = collections.defaultdict(set)
    for c, a in owned:
        baskets[c].add(a)
    nodes = sorted({a for _, a in owned})
    index = {a: k for k, a in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for items in baskets.values():
        for a, b in itertools.permutations(items, 2):
            w[index[a], index[b]] += 1
    out = w.sum(1)
    r = np.full(len(nodes), 1 / len(nodes))
    for _ in range(1000):
        flow = sum(r[k] * w[k] / out[k] for k in range(len(nodes)) if out[k] > 0)
        r = 0.15 / len(nodes) + 0.85 * (flow + r[out == 0].sum() / len(nodes))
    got = {row.artist_id: row.score for row in jobs.artist_copurchase_rank(spark, f"{data_dir}/sf0.001").collect()}
    assert set(got) == set(nodes)
    assert max(abs(got[a] - r[index[a]]) for a in nodes) < 1e-9


def test_album_clusters_are_connected_components(spark, con, data_dir):
    owned = con.execute("""SELECT DISTINCT i.customer_id, t.album_id FROM invoice i JOIN invoice_line l USING (invoice_id)
        JOIN track t USING (track_id) WHERE i.customer_id IS NOT NULL AND t.album_id IS NOT NULL""").fetchall()
    baskets = collections.defaultdict(set)
    for c, a in owned:
        baskets[c].add(a)
    pairs = collections.Counter()
    for items in baskets.values():
        pairs.update(itertools.combinations(sorted(items), 2))
    parent = {a: a for _, a in owned}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for (a, b), n in pairs.items():
        if n >= 3:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    members = collections.defaultdict(list)
    for a in parent:
        members[find(a)].append(a)
    want = {a: (min(m), len(m)) for m in members.values() for a in m}
    got = {r.album_id: (r.cluster_id, r.cluster_size)
           for r in jobs.album_copurchase_clusters(spark, f"{data_dir}/sf0.001").collect()}
    assert got == want


def test_employee_hierarchy_follows_chains(spark, con, data_dir):
    boss = dict(con.execute("SELECT employee_id, reports_to FROM employee").fetchall())
    want, reports = {}, collections.Counter()
    for e in boss:
        chain, x, root, depth = [e], e, None, None
        while True:
            p = boss[x]
            if p is None:
                root, depth = x, len(chain) - 1
                break
            if p in chain:
                break
            chain.append(p)
            if p not in boss:
                break
            x = p
        for a in chain[1:]:
            reports[a] += 1
        want[e] = (root, depth)
    direct = collections.Counter(v for v in boss.values() if v is not None)
    want = {e: (*want[e], direct[e], reports[e]) for e in boss}
    got = {r.employee_id: tuple(r)[1:] for r in jobs.employee_hierarchy(spark, f"{data_dir}/sf0.001").collect()}
    assert got == want


def test_approximate_counts_and_quantiles_within_bounds(spark, con, data_dir):
    root = f"{data_dir}/sf0.001"
    exact = dict(con.execute("""SELECT l.track_id, COUNT(DISTINCT i.customer_id) FROM invoice_line l JOIN invoice i
        USING (invoice_id) WHERE l.track_id IS NOT NULL AND i.customer_id IS NOT NULL GROUP BY 1""").fetchall())
    got = {r.track_id: r.buyers for r in jobs.approx_buyers_per_track(spark, root).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - v) <= max(1, 0.05 * v) for k, v in exact.items())
    monthly = dict(con.execute("""SELECT CAST(date_trunc('month', invoice_date) AS DATE), COUNT(DISTINCT customer_id)
        FROM invoice WHERE customer_id IS NOT NULL GROUP BY 1""").fetchall())
    est = {r.month: r.buyers for r in jobs.approx_monthly_active_buyers(spark, root).collect()}
    assert set(est) == set(monthly) and all(abs(est[m] - v) <= 0.05 * v for m, v in monthly.items())
    totals = collections.defaultdict(list)
    for country, total in con.execute("SELECT billing_country, total FROM invoice").fetchall():
        totals[country].append(float(total))
    for r in jobs.approx_order_value_quantiles(spark, root).collect():
        values, n = totals[r.country], len(totals[r.country])
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            v = float(v)
            assert sum(x < v for x in values) <= (q + 0.01) * n
            assert sum(x <= v for x in values) >= (q - 0.01) * n
