"""Numbering at scale, and values at the edge of what can be stored."""

from __future__ import annotations

from datetime import date
from decimal import Decimal, localcontext

from pyspark.sql import functions as F

from starmart.functions.money import times_rate
from starmart.functions.numbers import plain_number
from starmart.functions.text import WHITE_SPACE, normalize_key, strip_text
from starmart.operators.calendar import rates_to_calendar
from starmart.operators.dimensions import CUSTOMER, insert_new, seeded_dimension
from starmart.operators.facts import json_fact_rows
from starmart.operators.quality import storable
from starmart.session import ROWS_PER_TASK, deal_out


def test_every_new_member_gets_one_id_in_key_order(spark):
    seeded = seeded_dimension(spark, CUSTOMER)
    base, n = seeded.agg(F.max("idCustomer")).first()[0] or 0, 100_000
    blank = [F.lit(None).cast(f.dataType).alias(f.name) for f in CUSTOMER.schema.fields if f.name not in ("idCustomer", "cardCode")]
    new = spark.range(n).select(F.format_string("K%07d", "id").alias("_key"), F.format_string("K%07d", "id").alias("cardCode"), *blank)
    loaded, added = insert_new(seeded, new.repartition(13), CUSTOMER)
    numbers = added.select((F.substring("cardCode", 2, 7).cast("int") + 1 + base == F.col("idCustomer")).alias("right"))
    assert numbers.groupBy("right").count().collect() == [(True, n)]
    assert insert_new(loaded, new, CUSTOMER)[1].count() == 0


def test_odd_rate_lines_never_stop_a_load(spark):
    lines = [(2, "2024-01-01 foo", "500"), (3, "2024-01-02 23:59:00", "1500000.25"), (4, "2024-01-03", "1" + "0" * 12), (5, "2024-01-04", "9" * 40)]
    got = rates_to_calendar(spark.createDataFrame(lines, "line_no long, fecha string, tipocambio_usd_crc string"))
    assert {r.date.day: r.tc_usd_crc for r in got.collect()} == {2: Decimal("1500000.25"), 3: None, 4: None}


def test_money_times_rate_is_rounded_once(spark):
    rows = [("1.000001", "1500000.5"), ("-2.500001", "0.333333"), ("0.000001", "0.499999"), ("0.000001", "0.5"), ("-0.000001", "0.5"),
            ("123456789012345.654321", "2.000001"), ("999999999999999", "999999999999")]
    frame = spark.createDataFrame([(Decimal(a), Decimal(r)) for a, r in rows], "a decimal(21,6), r decimal(18,6)")
    got = [x[0] for x in frame.select(times_rate("a", "r")).collect()]
    wanted = [(Decimal(a) * Decimal(r)).quantize(Decimal("0.000001"), "ROUND_HALF_UP") for a, r in rows[:-1]]
    assert got == [*wanted, None]


def test_monthly_sales_are_valued_exactly_and_only_storable_ones_fit(spark):
    # Made-up sales: (quantity, price); the last total is too large to store.
    sales = [("1500000000", "2.5"), ("3", "0.000000400001"), ("-0.333333333", "0.000001500001"), ("999999999999", "1000000"),
             ("12345678.1234", "-1.654321"), ("+.5", "3."), ("0.12345678901234567890123", "1.0000000000000000000000000001"), ("9" * 60, "1"),
             ("0." + "0" * 50 + "1", "9" * 50)]
    rate = Decimal("1500.123457")
    rows = spark.createDataFrame([(i, q, p) for i, (q, p) in enumerate(sales)], "i int, q string, p string").select(
        F.lit("2024-01-01").cast("date").alias("date"), F.lit(2024).alias("year"), F.lit(1).alias("month"),
        F.col("i").cast("string").alias("item_code"), plain_number("q").alias("qty"),
        plain_number("p").alias("price"), F.lit(None).cast("string").alias("reject"))
    calendar = spark.createDataFrame([(date(2024, 1, 1), rate)], "date date, tc_usd_crc decimal(18,6)")
    facts = {int(r.item_code): r for r in json_fact_rows(rows, calendar).withColumn(
        "fits", storable(["quantity", "total_usd", "total_crc"])).collect()}
    for i, (q, p) in enumerate(sales):
        if i in (3, 7):
            assert not facts[i].fits
            continue
        with localcontext(prec=200):
            usd = Decimal(q) * Decimal(p)
            wanted = [x.quantize(Decimal("0.000001"), "ROUND_HALF_UP") for x in (usd, usd * rate)]
        assert [facts[i].total_usd, facts[i].total_crc] == wanted and facts[i].fits


def test_rows_are_dealt_out_by_their_number(spark):
    # Ten times the rows make ten times the tasks, not larger ones.
    few, many = (deal_out(spark.range(10), n * ROWS_PER_TASK, "id").rdd.getNumPartitions() for n in (40, 400))
    assert (few, many) == (40, 400)


def test_edge_white_space_of_any_kind_is_removed(spark):
    # Texts made up for the test: every character below U+3100 that Java's regular expressions call white space, and its neighbours.
    texts = [f"{chr(c)}a{chr(c)}b{chr(c)}" for c in range(1, 0x3100) if not 0xD800 <= c < 0xE000]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert df.where(strip_text("t") != F.regexp_replace("t", r"(?U)^\s+|\s+$", "")).count() == 0


def test_codes_are_stripped_at_either_end_whatever_the_other_end_is(spark):
    ends = ["", "a", "~", "\x7f", "\x01", "é", *WHITE_SPACE]
    texts = [None, *(f"{first}k k{last}" for first in ends for last in ends), *ends]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", normalize_key("t").alias("key"))
    assert {r.t: r.key for r in got.collect()} == {t: t and (t.strip(WHITE_SPACE).upper() or None) or None for t in texts}
