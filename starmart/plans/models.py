"""Predictive reports: brand demand forecast and credit-note propensity.

Both are learned with distributed Spark aggregations (and Spark ML for the
propensity model); nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import currency_code, normalize_key
from starmart.plans import warehouse
from starmart.session import store
from starmart.sources import read_erp

# ----------------------------------------------------------- forecasting
LAST_TRAINING_MONTH = 202506
FORECAST_MONTHS = [202507, 202508, 202509, 202510, 202511, 202512]
SEASONAL_SHRINK = 0.5     # weight of the seasonal index against a flat profile
LEVEL_MONTHS = 12         # months whose mean sets the level


def _month_index(ym: Column) -> Column:
    """yyyymm -> months since year 0, so month arithmetic is subtraction."""
    return (ym / 100).cast("int") * 12 + (ym % 100).cast("int") - 1


def brand_month_quantity(fact: DataFrame, product: DataFrame) -> DataFrame:
    """(brand, ym, quantity) from fact rows, brand taken from the product dimension."""
    rows = fact.join(product.select("idProduct", "brand"), "idProduct", "left")
    return rows.groupBy("brand", (F.col("idDate") / 100).cast("int").alias("ym")).agg(
        F.sum("quantity").cast("double").alias("quantity"))


def forecast_brand_months(monthly: DataFrame, last_training: int = LAST_TRAINING_MONTH,
                          horizon: list[int] = FORECAST_MONTHS) -> DataFrame:
    """Level x seasonal index per brand, from months up to ``last_training`` only.

    Every brand's history is densified from its first month to the last
    training month (missing months count as 0). The level is the mean of the
    last ``LEVEL_MONTHS`` months; the seasonal index of a calendar month is its
    mean over the history divided by the overall monthly mean, shrunk toward 1.
    Brands are those with quantity booked in the six months ending at
    ``last_training``.
    """
    last = F.lit(last_training)
    hist = monthly.where(F.col("ym") <= last).withColumn("mi", _month_index(F.col("ym")))
    span = hist.groupBy("brand").agg(F.min("mi").alias("first_mi"))
    # Densify per brand with a generated sequence of its months (a bounded explode, not a join of all pairs).
    dense = (span.select("brand", F.explode(F.sequence("first_mi", _month_index(last))).alias("mi"))
             .join(hist.select("brand", "mi", "quantity"), ["brand", "mi"], "left")
             .withColumn("quantity", F.coalesce("quantity", F.lit(0.0)))
             .withColumn("moy", F.col("mi") % 12 + 1))
    end = _month_index(last)
    active = hist.where(F.col("mi") > end - 6).select("brand").distinct()
    level = dense.where(F.col("mi") > end - LEVEL_MONTHS).groupBy("brand").agg(F.avg("quantity").alias("level"))
    overall = dense.groupBy("brand").agg(F.avg("quantity").alias("overall"))
    seasonal = (dense.groupBy("brand", "moy").agg(F.avg("quantity").alias("moy_mean"))
                .join(overall, "brand")
                .withColumn("index", F.when(F.col("overall") > 0, F.col("moy_mean") / F.col("overall"))
                            .otherwise(F.lit(1.0)))
                .withColumn("index", F.lit(1 - SEASONAL_SHRINK) + F.lit(SEASONAL_SHRINK) * F.col("index")))
    targets = active.select(
        "brand", F.explode(F.array(*[F.lit(m) for m in horizon])).alias("ym"))
    out = (targets.withColumn("moy", F.col("ym") % 100)
           .join(level, "brand", "left")
           .join(seasonal.select("brand", "moy", "index"), ["brand", "moy"], "left"))
    forecast = F.greatest(F.lit(0.0), F.coalesce("level", F.lit(0.0)) * F.coalesce("index", F.lit(1.0)))
    return out.select("brand", (F.col("ym") / 100).cast("int").alias("year"),
                      (F.col("ym") % 100).cast("int").alias("month"), forecast.alias("forecast"))


def demand_forecast_by_brand(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly quantity forecast per brand for 2025-07..2025-12, trained on months up to 2025-06."""
    t = warehouse.shared_warehouse(spark, folder).tables()
    return forecast_brand_months(brand_month_quantity(t.fact, t.product))


# ------------------------------------------------------ credit propensity
SCORE_FROM = "2025-01-01"
SCORE_UNTIL = "2026-01-01"
SMOOTHING = 50.0          # pseudo-lines of the overall rate added to every category


def invoice_line_labels(erp) -> DataFrame:
    """Distinct invoice lines with a header and quantity > 0, labelled 1 when a linked credit names them.

    Lines and the credits that name them are united and dealt out by document
    once, which serves the grouping by line and the join with the headers.
    """
    heads = erp.invoices.select("doc_entry", "doc_date", "card_code", "slp_code", "doc_cur", "create_ts")
    content = ["item_code", "quantity", "line_total"]
    lines = erp.invoice_lines.where(F.col("quantity") > 0).select("doc_entry", "line_num", *content, F.lit(0.0).alias("label"))
    credited = (erp.credit_lines.where(F.col("base_entry").isNotNull() & F.col("base_line").isNotNull())
                .join(erp.credit_notes.select("doc_entry"), "doc_entry", "left_semi")
                .select(F.col("base_entry").alias("doc_entry"), F.col("base_line").alias("line_num"), F.lit(1.0).alias("label")))
    rows = lines.unionByName(credited, allowMissingColumns=True).repartition("doc_entry")
    return (rows.groupBy("doc_entry", "line_num")
            .agg(*[F.first(c, ignorenulls=True).alias(c) for c in content], F.max("label").alias("label"))
            .where(F.col("quantity").isNotNull()).join(heads, "doc_entry"))


def line_features(lines: DataFrame) -> DataFrame:
    """Categorical keys and numeric features of each line (all from the line and its header)."""
    price = F.col("line_total") / F.col("quantity")
    return lines.select(
        "doc_entry", "line_num", "doc_date", "label",
        normalize_key("card_code").alias("customer"),
        F.coalesce(normalize_key("item_code"), F.lit(NO_ITEM)).alias("item"),
        F.coalesce(F.col("slp_code").cast("string"), F.lit("none")).alias("salesperson"),
        F.coalesce(currency_code("doc_cur"), F.lit("none")).alias("currency"),
        F.floor(F.log10(F.greatest(price.cast("double"), F.lit(1e-6))) * 4).cast("string").alias("price_band"),
        F.log1p(F.col("quantity").cast("double")).alias("log_qty"),
        F.least(F.lit(365.0), F.greatest(F.lit(0.0), F.datediff(F.to_date("create_ts"), "doc_date").cast("double"))).alias("entry_lag"))


CATEGORIES = ["customer", "item", "salesperson", "currency", "price_band", "brand"]
NO_ITEM = ""              # stands for a missing item code; no normalised code is empty


def category_logits(lines: DataFrame, products: DataFrame) -> dict[str, DataFrame]:
    """Smoothed log-odds of a return per category value, from the lines marked ``train``.

    Items also carry those of their brand, so that a line finds both in one join.
    """
    prior = lines.where("train").agg(F.avg("label").alias("_prior"))  # one row

    def counted(rows: DataFrame, key: str, pos: Column, n: Column) -> DataFrame:
        return rows.groupBy(key).agg(F.sum(pos).alias("_pos"), F.sum(n).alias("_n"))

    def logit(counts: DataFrame, name: str) -> DataFrame:
        rate = (F.col("_pos") + F.lit(SMOOTHING) * F.col("_prior")) / (F.col("_n") + F.lit(SMOOTHING))
        return (counts.crossJoin(F.broadcast(prior)).withColumn(f"{name}_logit", F.log(rate / (F.lit(1.0) - rate)))
                .drop("_pos", "_n", "_prior"))

    pos, n = F.when(F.col("train"), F.col("label")).otherwise(0.0), F.col("train").cast("long")
    found = {k: logit(counted(lines, k, pos, n), k) for k in CATEGORIES if k not in ("item", "brand")}
    brand_of = products.select(normalize_key("item_code").alias("item"), normalize_key("u_marca").alias("brand")).dropDuplicates(["item"])
    items = (store(counted(lines, "item", pos, n), "item-returns").join(brand_of, "item", "left")
             .withColumn("brand", F.coalesce("brand", F.lit("none"))))
    brands = logit(counted(items, "brand", F.col("_pos"), F.col("_n")), "brand")
    # A missing item code says nothing of its own.
    known = [F.when(F.col("item") != NO_ITEM, F.col(c)).otherwise(F.lit(0)).alias(c) for c in ("_pos", "_n")]
    found["item"] = logit(items.select("item", "brand", *known), "item").join(brands, "brand").drop("brand")
    return found


def credit_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """Score 2025 invoice lines by the chance a linked credit note returns them; learned on earlier lines.

    The lines are joined with their credits and headers once, and with the
    log-odds of their categories once. Both results are stored, so that fitting
    and scoring only read columns and shuffle nothing.
    """
    erp = read_erp(spark, folder)
    lines = line_features(invoice_line_labels(erp)).where(F.col("doc_date") < F.lit(SCORE_UNTIL).cast("date"))
    lines = store(lines.withColumn("train", F.col("doc_date") < F.lit(SCORE_FROM).cast("date")).drop("doc_date"), "line-features")
    encoded = lines
    for key, logits in category_logits(lines, erp.products).items():
        # Customers and items grow with the data: stored, their size tells the planner how to join them.
        # The other categories have a few dozen values: bounded broadcasts.
        logits = store(logits, f"{key}-logits") if key in ("customer", "item") else F.broadcast(logits)
        encoded = encoded.join(logits, key, "left")
    features = [f"{k}_logit" for k in CATEGORIES] + ["log_qty", "entry_lag"]
    # Only a missing customer has no log-odds of its own: it counts as an average one.
    average = F.broadcast(lines.where("train").agg(F.avg("label").alias("_prior")))
    encoded = encoded.crossJoin(average).withColumn(
        "customer_logit", F.coalesce("customer_logit", F.log(F.col("_prior") / (F.lit(1.0) - F.col("_prior")))))
    encoded = store(encoded.select("doc_entry", "line_num", "train", "label", *features), "encoded-lines")

    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001),
    ])
    model = pipeline.fit(encoded.where("train")).stages[-1]
    # The model as one expression, so that scoring stays within the query's own plan.
    weighted = [F.coalesce(F.col(c), F.lit(0.0)) * float(w) for c, w in zip(features, model.coefficients.toArray())]
    chance = 1 / (1 + F.exp(-sum(weighted, F.lit(float(model.intercept)))))
    return encoded.where(~F.col("train")).select("doc_entry", "line_num", chance.alias("score"))
