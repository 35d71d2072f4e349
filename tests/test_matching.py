"""The credit matcher against a plain sequential model, and hand cases."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from itertools import groupby

import numpy as np
import pandas as pd

from starmart import schemas as S
from starmart.operators import matching
from starmart.operators.stock import Stock
from starmart.sources import read_erp
from tests.conftest import sf_dir


def brute_force(inv: pd.DataFrame, inv_lines: pd.DataFrame, cn: pd.DataFrame, cl: pd.DataFrame):
    """Sequential model of the matching rules, written independently of the library."""
    lines = inv_lines.merge(inv, on="doc_entry")
    credits = cl.merge(cn, on="doc_entry").sort_values(["doc_entry", "line_num"])
    qty = lines["quantity"].map(float).to_numpy()
    price = np.where(qty != 0, lines["line_total"].map(float).to_numpy() / np.where(qty != 0, qty, 1), np.nan)
    micros = lambda x: int(x * 10**6)  # exact, unlike sums of floats
    rem = lines["quantity"].map(micros).to_numpy(dtype=object)
    slp = lines["slp_code"].to_numpy(dtype=float, na_value=np.nan)
    groups: dict = {}
    for i, k in enumerate(zip(lines["card_code"], lines["item_code"], lines["doc_cur"])):
        groups.setdefault(k, []).append(i)
    out, ranks = {}, {}
    for c in credits.itertuples(index=False):
        q, total = float(c.quantity), float(c.line_total)
        key = (c.doc_entry, c.line_num)
        if q <= 1e-6 or total <= 1e-4:
            out[key] = (None, "skipped")
            continue
        p = total / q
        base = np.zeros(len(lines), dtype=bool)
        if not (pd.isna(c.card_code) or pd.isna(c.item_code) or pd.isna(c.doc_cur)):
            base[groups.get((c.card_code, c.item_code, c.doc_cur), [])] = True
        if not pd.isna(c.slp_code):
            base &= (slp == c.slp_code)
        base &= np.abs(price - p) <= max(1e-4, 1e-4 * p)
        listed = base & (qty > 1e-6)
        cand = base & (rem > 1).astype(bool)
        dates = lines["doc_date"].to_numpy()

        def order(mask):
            idx = np.flatnonzero(mask)
            prior = idx[dates[idx] <= c.doc_date]
            if prior.size:
                sub = lines.iloc[prior]
                return prior[np.lexsort((sub["line_num"], sub["doc_entry"],
                                         -sub["doc_date"].map(dt.date.toordinal)))], True
            sub = lines.iloc[idx]
            return idx[np.lexsort((sub["line_num"], sub["doc_entry"], sub["doc_date"].map(dt.date.toordinal)))], False

        ranks[key] = [(int(lines["doc_entry"].iat[i]), int(lines["line_num"].iat[i])) for i in order(listed)[0]]
        if not cand.any():
            out[key] = (None, "no_candidate")
            continue
        seq, was_prior = order(cand)
        need = micros(c.quantity)
        hit = [i for i in seq if rem[i] + 1 >= need]
        if not hit:
            out[key] = (None, "too_little_left")
            continue
        i = hit[0]
        rem[i] = max(0, rem[i] - need)
        out[key] = ((int(lines["doc_entry"].iat[i]), int(lines["line_num"].iat[i])),
                    "matched_prior" if was_prior else "matched_later")
    return out, ranks


def _pandas(erp):
    return (erp.invoices.toPandas(), erp.invoice_lines.toPandas(), erp.credit_notes.toPandas(),
            erp.credit_lines.toPandas())


def test_matcher_equals_sequential_model(spark):
    erp = read_erp(spark, sf_dir("0.01"))
    expected, ranks = brute_force(*_pandas(erp))
    got = matching.match_credits(erp.invoices, erp.invoice_lines, erp.credit_notes, erp.credit_lines).toPandas()
    assert len(got) == len(expected)
    for r in got.itertuples(index=False):
        link = None if pd.isna(r.inv_entry) else (int(r.inv_entry), int(r.inv_line))
        assert expected[(r.credit_entry, r.credit_line)] == (link, r.outcome), r
    cands = matching.rank_candidates(erp.invoices, erp.invoice_lines, erp.credit_notes,
                                     erp.credit_lines).toPandas()
    got_ranks = {}
    for r in cands.sort_values("rank").itertuples(index=False):
        got_ranks.setdefault((r.credit_entry, r.credit_line), []).append((r.inv_entry, r.inv_line))
    assert got_ranks == {k: v for k, v in ranks.items() if v}


def _run(spark, inv_rows, credit_rows):
    """inv_rows: (entry, date, qty, price, slp); credit_rows: (entry, date, qty, price, slp)."""
    ts = dt.datetime(2024, 1, 1)
    inv = [(e, e + 1000, d, "C1", s, "USD", ts) for e, d, q, p, s in inv_rows]
    lines = [(e, 0, "A", Decimal(str(q)), Decimal(str(q * p))) for e, d, q, p, s in inv_rows]
    cn = [(e, e + 5000, d, "C1", s, "USD", ts) for e, d, q, p, s in credit_rows]
    cl = [(e, 0, "A", Decimal(str(q)), Decimal(str(round(q * p, 6))), None, None) for e, d, q, p, s in credit_rows]
    frames = (spark.createDataFrame(inv, S.DOCUMENT_HEADER), spark.createDataFrame(lines, S.INVOICE_LINE),
              spark.createDataFrame(cn, S.DOCUMENT_HEADER), spark.createDataFrame(cl, S.CREDIT_LINE))
    res = matching.match_credits(*frames).toPandas().sort_values("credit_entry")
    return [None if pd.isna(x) else int(x) for x in res["inv_entry"]]


def test_hand_cases(spark):
    d = dt.date
    # latest prior wins
    assert _run(spark, [(1, d(2024, 1, 1), 10, 10, 7), (2, d(2024, 1, 5), 10, 10, 7)],
                [(1, d(2024, 1, 10), 1, 10, 7)]) == [2]
    # only later invoices: earliest first
    assert _run(spark, [(1, d(2024, 1, 15), 10, 10, 7), (2, d(2024, 1, 20), 10, 10, 7)],
                [(1, d(2024, 1, 10), 1, 10, 7)]) == [1]
    # depletion: 6 matched, 6 unmatched, 4 matched
    assert _run(spark, [(1, d(2024, 1, 1), 10, 10, 7)],
                [(1, d(2024, 2, 1), 6, 10, 7), (2, d(2024, 2, 2), 6, 10, 7), (3, d(2024, 2, 3), 4, 10, 7)]
                ) == [1, None, 1]
    # no splitting across two invoices of 3
    assert _run(spark, [(1, d(2024, 1, 1), 3, 10, 7), (2, d(2024, 1, 2), 3, 10, 7)],
                [(1, d(2024, 2, 1), 5, 10, 7)]) == [None]
    # an earlier invoice with too little left blocks a later one
    assert _run(spark, [(1, d(2024, 1, 1), 1, 10, 7), (2, d(2024, 3, 1), 10, 10, 7)],
                [(1, d(2024, 2, 1), 5, 10, 7)]) == [None]
    # price band: 100.009 is within 0.01 of 100, 100.02 is not
    assert _run(spark, [(1, d(2024, 1, 1), 1, 100.009, 7)], [(1, d(2024, 2, 1), 1, 100, 7)]) == [1]
    assert _run(spark, [(1, d(2024, 1, 1), 1, 100.02, 7)], [(1, d(2024, 2, 1), 1, 100, 7)]) == [None]
    # a credit without salesperson matches any salesperson
    assert _run(spark, [(1, d(2024, 1, 1), 1, 10, 7)], [(1, d(2024, 2, 1), 1, 10, None)]) == [1]


def test_one_hot_group_equals_sequential_model(spark):
    """Made-up documents of one customer and item: prices that chain together, repeated lines, very large quantities."""
    rng, ts = random.Random(5), dt.datetime(2024, 1, 1)
    day = lambda: dt.date(2024, 1, 1) + dt.timedelta(days=rng.randrange(60))
    price = lambda: Decimal(rng.choice([100, 200])) + Decimal(rng.randrange(12)) * Decimal("0.004") + 20 * rng.randrange(2)

    def documents(count, most, sellers):
        heads = [(e, e + 1000, day(), "C1", rng.choice(sellers), "USD", ts) for e in range(count)]
        lines = []
        for e in range(count):
            q = Decimal(rng.randrange(1, most)) + rng.choice([Decimal("0"), Decimal("0.000001"), Decimal("0.5")])
            lines.append((e, rng.randrange(3), "A", q, round(q * price(), 6)))
        return heads, lines

    inv, inv_lines = documents(500, 40, [1, 2, 3, None])
    cn, cl = documents(900, 25, [1, 2, 3, 3, 9])
    cn[::50] = [(*h[:4], None, *h[5:]) for h in cn[::50]]  # some name no salesperson
    big = Decimal(10) ** 13
    inv_lines += [*inv_lines[:20], (3, 7, "B", big, big * 2), (4, 7, "B", big, big * 2)]
    cl += [(800, 8, "B", big - 1, (big - 1) * 2), (801, 8, "B", Decimal(5), Decimal(10)), (802, 8, "B", Decimal(1), Decimal(2))]
    frames = (spark.createDataFrame(inv, S.DOCUMENT_HEADER), spark.createDataFrame(inv_lines, S.INVOICE_LINE),
              spark.createDataFrame(cn, S.DOCUMENT_HEADER), spark.createDataFrame([(*c, None, None) for c in cl], S.CREDIT_LINE))
    expected, _ = brute_force(*[f.toPandas() for f in frames])
    got = {(r.credit_entry, r.credit_line): (None if r.inv_entry is None else (r.inv_entry, r.inv_line), r.outcome)
           for r in matching.match_credits(*frames, credits_at_once=100).collect()}
    assert got == expected
    assert {o for _, o in got.values()} == {"matched_prior", "matched_later", "too_little_left", "no_candidate"}


def test_price_clusters_of_a_group_in_many_partitions(spark):
    rng = random.Random(2)
    rows = [(rng.choice("ab"), "i", "USD", rng.choice([1, 2]), i, 0, round(rng.uniform(10, 20) + 5 * rng.randrange(3), 3)) for i in range(4000)]
    credits = spark.createDataFrame(rows, "card_code string, item_code string, doc_cur string, slp_code int, doc_entry long, line_num int, price double")
    expected, reach = [], {}
    for r in sorted(rows, key=lambda r: (r[0], r[6] - 1e-4 * r[6])):
        if r[6] * (1 - 1e-4) > reach.get(r[0], (0, 0))[0]:
            reach[r[0]] = (0, r[4])
        reach[r[0]] = (r[6] * (1 + 1e-4), reach[r[0]][1])
        expected.append((r[4], reach[r[0]][1]))
    groups = lambda pairs: {frozenset(i for i, _ in g) for _, g in groupby(sorted(pairs, key=lambda p: p[1]), key=lambda p: p[1])}
    got = matching.price_clusters(credits).select("doc_entry", "cluster").collect()
    assert groups(map(tuple, got)) == groups(expected) and 50 < len(groups(expected)) < 3000


def test_stock_finds_what_a_scan_finds():
    rng = random.Random(3)
    for _ in range(60):
        n = rng.randrange(1, 40)
        days = np.sort([rng.randrange(10) for _ in range(n)])
        left, price = np.array([rng.randrange(9) for _ in range(n)]), np.array([rng.choice([1.0, 1.5, 2.0]) for _ in range(n)])
        stock = Stock(days, left.copy(), price)
        for _ in range(40):
            begin, need, last = rng.randrange(n), rng.randrange(1, 9), rng.random() < 0.5
            end, asked = rng.randrange(begin, n + 1), rng.choice([1.0, 1.2, 2.0])
            hits = [i for i in range(begin, end) if left[i] >= need and abs(price[i] - asked) <= 0.3]
            assert stock.find(begin, end, need, asked, 0.3, last) == (hits[-1 if last else 0] if hits else -1)
            if hits:
                stock.take(hits[0], need)
                left[hits[0]] -= need
