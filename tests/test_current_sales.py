"""Reports on current sales and marketing against brute force, over a made-up shop with NULLs, repeats, corrections and ties."""

import itertools
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal as D

import pytest
from encore.operators import current, lifecycle, marketing
from encore.sources.store import SCHEMAS, store_from_rows

GENRES = {1: "Rock", 2: "World", 3: "World", 4: "Jazz"}
ARTISTS = {1: "Ash", 2: None, 3: None}
ALBUMS = {1: ("Live", 1), 2: ("Live", 2), 3: ("Live", 3), 4: ("Hits", 2), 5: ("Live", None)}
TRACKS = {t: (random.Random(t).choice([1, 2, 3, 4, 5, None]), random.Random(-t).choice([1, 2, 3, 4, None, 99])) for t in range(1, 25)}
COUNTRIES = {c: ["USA", "usa", "Peru", None][c % 4] for c in range(12)}


@pytest.fixture(scope="module")
def sales():
    """(invoice versions as (id, customer, date, total, loaded), lines as (id, invoice, track, price, quantity))"""
    draw = random.Random(11)
    invoices = []
    for i in range(150):
        day = datetime(2023, 1, 1) + timedelta(days=draw.randrange(400), hours=draw.randrange(24))
        for late in range(draw.choice([1, 1, 1, 2, 3])):
            version = (i, draw.choice([*COUNTRIES, None, 500]), day - timedelta(days=late * 20), D(draw.randrange(900)) / 100, day + timedelta(days=late * 45))
            invoices += [version] * draw.choice([1, 1, 2])
    lines = [(n, draw.choice([*range(150), 999]), draw.choice([*TRACKS, None, 777]), draw.choice([D("0.99"), D("1.50"), None]), draw.randint(1, 3)) for n in range(600)]
    return invoices, lines + lines[:40]


@pytest.fixture(scope="module")
def shop(spark, sales):
    invoices, lines = sales
    return store_from_rows(spark, {
        "genre": list(GENRES.items()), "artist": list(ARTISTS.items()), "album": [(a, *rest) for a, rest in ALBUMS.items()],
        "track": [(t, f"t{t}", album, genre, None, 1, 1, D("1.00")) for t, (album, genre) in TRACKS.items()],
        "shopper": [tuple({"customer_id": c, "country": land, "email": f"{c}@x.example"}.get(f, "x") for f in SCHEMAS["shopper"].fieldNames()) for c, land in COUNTRIES.items()],
        "invoice": [(i, c, d, "a", "b", None, None, None, total, loaded) for i, c, d, total, loaded in invoices], "invoice_line": lines})


@pytest.fixture(scope="module")
def newest(sales):
    """Each line once, as (invoice, customer, date, track, units, revenue) with the newest version of its invoice."""
    last = {}
    for version in sorted(sales[0], key=lambda v: v[4]):
        last[version[0]] = version
    return [(i, *last[i][1:3], track, n, (price or 0) * n) for _, i, track, price, n in set(sales[1]) if i in last]


def test_cube_counts_every_level_exactly(shop, newest):
    groups = defaultdict(list)
    for i, c, day, track, units, revenue in newest:
        keys = (date(day.year, day.month, 1), COUNTRIES.get(c), GENRES.get(TRACKS.get(track, (None, None))[1]))
        for summed in itertools.product((0, 1), repeat=3):
            groups[(*(None if s else k for k, s in zip(keys, summed)), *summed)].append((i, c, units, revenue))
    want = {k: (len({r[0] for r in g}), len({r[1] for r in g} - {None}), sum(r[2] for r in g), sum(r[3] for r in g)) for k, g in groups.items()}
    found = current.sales_dashboard_cube(shop).collect()
    assert {tuple(r)[:6]: tuple(r)[6:] for r in found} == want and len(found) == len(want)


def test_cube_reads_lines_twice_whatever_the_number_of_levels(shop, capsys):
    current.sales_dashboard_cube(shop).explain()
    scans = [line for line in capsys.readouterr().out.splitlines() if "Scan" in line and "invoice_line_id#" in line.split("Scan")[1]]
    # Once to find the best-sellers, once to add lines up.
    assert len(scans) <= 2


def test_cube_is_the_same_when_few_tracks_are_looked_up_in_place(shop, monkeypatch):
    whole = {tuple(r) for r in current.sales_dashboard_cube(shop).collect()}
    monkeypatch.setattr(current, "BEST_SELLERS", 3)
    assert {tuple(r) for r in current.sales_dashboard_cube(shop).collect()} == whole


def test_weekly_chart_remembers_earlier_weeks(shop, newest):
    weeks = defaultdict(lambda: defaultdict(lambda: [D(0), 0]))
    for _, _, day, track, units, revenue in newest:
        if track in TRACKS:
            sold = weeks[day.date() - timedelta(days=day.weekday())][track]
            sold[0] += revenue
            sold[1] += units
    want, places = [], defaultdict(dict)
    for week in sorted(weeks):
        for place, (track, (total, units)) in enumerate(sorted(weeks[week].items(), key=lambda x: (-x[1][0], x[0]))[:3], 1):
            places[track][week] = place
            want.append((week, place, track, f"t{track}", total, units, places[track].get(week - timedelta(days=7)), min(places[track].values()), len(places[track])))
    assert sorted(map(tuple, current.weekly_track_chart(shop, size=3).collect())) == want


def test_restatements_show_what_was_known_each_month(shop, sales):
    versions = set(sales[0])

    def month(day):
        return day.year * 12 + day.month - 1

    last, want = max(month(v[4]) for v in versions), []
    for sold in sorted({month(v[2]) for v in versions}):
        before = None
        for known in range(sold, last + 1):
            state = {}
            for v in sorted(versions, key=lambda v: v[4]):
                if month(v[4]) <= known:
                    state[v[0]] = v
            counted = [v[3] for v in state.values() if month(v[2]) == sold]
            want.append((date(sold // 12, sold % 12 + 1, 1), date(known // 12, known % 12 + 1, 1), len(counted), sum(counted, D(0)),
                         None if before is None else sum(counted, D(0)) - before))
            before = sum(counted, D(0))
    assert sorted(map(tuple, current.revenue_restatement_history(shop.invoice).collect()), key=lambda r: r[:2]) == want


def given_lines(sales):
    """Lines as given, joined with every row of their invoice."""
    return [(c, day, track, (price or 0) * n, i) for _, i, track, price, n in sales[1] for j, c, day, _, _ in sales[0] if i == j]


def test_promotion_leaves_out_who_owns_the_album(shop, sales):
    genre = {t: GENRES.get(g) for t, (_, g) in TRACKS.items()}
    title = {t: (ALBUMS[a][0], ARTISTS[ALBUMS[a][1]]) for t, (a, _) in TRACKS.items() if a and ALBUMS[a][1]}
    lines = [(c, t, spent) for c, _, t, spent, _ in given_lines(sales) if COUNTRIES.get(c) == "USA" and t in TRACKS]
    by_genre, by_album = Counter(), Counter()
    for c, t, spent in lines:
        if genre[t]:
            by_genre[genre[t]] += spent
            if t in title:
                by_album[genre[t], title[t]] += spent
    best = {g: min((a for h, a in by_album if h == g), key=lambda a: (-by_album[g, a], a[0], a[1] is None, a[1] or "")) for g in by_genre}
    assert any(artist is None for _, artist in best.values())
    want = {}
    for g, album in best.items():
        owners = {c for c, t, _ in lines if title.get(t) == album}
        for c, t, spent in lines:
            if genre[t] == g and c not in owners:
                want[g, *album, c, f"{c}@x.example"] = want.get((g, *album, c, f"{c}@x.example"), 0) + spent
    assert {tuple(r)[:5]: r.genre_spent for r in marketing.promotion_audience(shop).collect()} == want


def test_churn_factors_cover_the_same_customers(shop):
    found = lifecycle.churn_risk_factors(shop).collect()
    totals = defaultdict(lambda: [0, 0])
    for r in found:
        totals[r.factor][0] += r.customers
        totals[r.factor][1] += r.churned_customers
    assert set(totals) == {"country", "customer_type", "repeat_buyer", "multi_genre"} and len({tuple(t) for t in totals.values()}) == 1
    everyone, churned = totals["country"]
    assert {r.value for r in found if r.factor == "country"} == {"USA", "usa", "Peru", None}
    for r in found:
        assert r.lift is None if not churned else abs(float(r.lift) - r.churned_customers * everyone / (r.customers * churned)) <= 0.005
