"""Churn, retention and lifetime value.

"Now" is the newest invoice date over the whole invoice table; a customer is
churned when their last purchase is strictly older than that minus a number
of calendar months.  Three populations exist and each report names its own:

* ``churn_rate`` / ``inactive_customers`` / ``country_scorecard``: every
  shopper; a never-buyer is churned; invoices without lines count.
* ``regional_churn`` / ``customer_lifetime_value``: customers with at least
  one invoice line; invoices without lines are ignored.
* ``churn_risk_by_country``: every shopper, but a never-buyer is *not* churned.

Lines are summed per invoice id before they meet the invoice table, so the
largest join in these reports is invoice-sized, not line-sized.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.calendar import churn_cutoff, month_start, newest_invoice_date, years_before
from encore.functions.money import SUM_TYPE, exact_mean, exact_ratio, money_sum_or_zero, percent
from encore.functions.ranking import keep_top_per_group
from encore.functions.sqltext import percent_sql, ratio_sql
from encore.operators.facts import catalogue_tracks, invoice_lines
from encore.session import dealt
from encore.sources.store import Store


def line_totals_per_invoice(store: Store) -> DataFrame:
    """Per invoice id: line rows, line revenue (NULL if no priced line) and units."""
    return (dealt(store.invoice_line, "invoice_id").groupBy("invoice_id")
            .agg(F.count(F.lit(1)).alias("line_rows"),
                 F.sum(F.col("unit_price") * F.col("quantity")).alias("line_revenue"),
                 F.sum("quantity").alias("line_quantity")))


def _invoices_with_lines(store: Store, customers: DataFrame) -> DataFrame:
    """Invoice rows of ``customers`` that have lines, with their line totals.

    Equivalent to joining the lines themselves: each invoice row meets all
    lines of its id once.
    """
    return (store.invoice.select("invoice_id", "customer_id", "invoice_date")
            .join(customers, "customer_id")
            .join(line_totals_per_invoice(store), "invoice_id"))


def _last_purchase(store: Store) -> DataFrame:
    return (store.invoice.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.max("invoice_date").alias("last_purchase"), F.min("invoice_date").alias("first_purchase"),
                 F.count(F.lit(1)).alias("orders"), F.sum("total").alias("spent")))


def _all_shoppers_with_history(store: Store, *cols: str) -> DataFrame:
    return store.shopper.select("customer_id", *cols).join(_last_purchase(store), "customer_id", "left")


def _churned_or_never(cutoff: Column) -> Column:
    return F.when(F.col("last_purchase").isNull() | (F.col("last_purchase") < cutoff), 1).otherwise(0)


# ---------------------------------------------------------------------------
# Every shopper; never-buyers are churned


def churn_rate(store: Store, months: int = 3) -> DataFrame:
    """One row: shoppers, churned shoppers and the churn percentage."""
    base = _all_shoppers_with_history(store)
    flag = _churned_or_never(churn_cutoff(store.invoice, months))
    agg = base.agg(F.count(F.lit(1)).alias("total_customers"), F.sum(flag).alias("churned"))
    return agg.select("total_customers", F.coalesce("churned", F.lit(0)).cast("bigint").alias("churned_customers"),
                      percent("churned", "total_customers").alias("churn_rate_percent"))


CHURN_CUTOFF_SQL = "((SELECT MAX(invoice_date) FROM invoice) - INTERVAL 3 MONTH)"

CHURN_RATE_SQL = f"""
WITH c AS (SELECT s.customer_id, MAX(i.invoice_date) AS last_purchase
           FROM shopper s LEFT JOIN invoice i ON i.customer_id = s.customer_id GROUP BY s.customer_id),
f AS (SELECT COUNT(*) AS total_customers,
             SUM(CASE WHEN last_purchase IS NULL OR last_purchase < {CHURN_CUTOFF_SQL} THEN 1 ELSE 0 END) AS churned
      FROM c)
SELECT total_customers, CAST(churned AS BIGINT) AS churned_customers,
       {percent_sql('churned', 'total_customers')} AS churn_rate_percent FROM f
"""


def inactive_customers(store: Store, months: int = 3) -> DataFrame:
    """Shoppers with no purchase since the cutoff; never-buyers first, then oldest last purchase."""
    base = _all_shoppers_with_history(store, "first_name", "last_name")
    flag = _churned_or_never(churn_cutoff(store.invoice, months))
    return (base.where(flag == 1).orderBy(F.asc_nulls_first("last_purchase"))
            .select("customer_id", "first_name", "last_name"))


INACTIVE_CUSTOMERS_SQL = f"""
WITH c AS (SELECT s.customer_id, s.first_name, s.last_name, MAX(i.invoice_date) AS last_purchase
           FROM shopper s LEFT JOIN invoice i ON i.customer_id = s.customer_id
           GROUP BY s.customer_id, s.first_name, s.last_name)
SELECT customer_id, first_name, last_name FROM c
WHERE last_purchase IS NULL OR last_purchase < {CHURN_CUTOFF_SQL}
ORDER BY last_purchase ASC NULLS FIRST
"""


def country_scorecard(store: Store, months: int = 3) -> DataFrame:
    """One row per shopper country: head count, buyers, invoiced and line revenue, churn."""
    line_rev = (store.invoice.select("invoice_id", "customer_id")
                .join(line_totals_per_invoice(store).select("invoice_id", "line_revenue"), "invoice_id")
                .groupBy("customer_id").agg(F.sum("line_revenue").alias("line_revenue")))
    base = _all_shoppers_with_history(store, "country").join(line_rev, "customer_id", "left")
    flag = _churned_or_never(churn_cutoff(store.invoice, months))
    agg = (base.groupBy("country")
           .agg(F.count(F.lit(1)).alias("customers"),
                F.count("last_purchase").alias("buyers"),
                money_sum_or_zero("spent").alias("invoice_revenue"),
                money_sum_or_zero("line_revenue").alias("line_revenue"),
                F.sum(flag).cast("bigint").alias("churned_customers")))
    return agg.select("country", "customers", "buyers", "invoice_revenue", "line_revenue", "churned_customers",
                      percent("churned_customers", "customers").alias("churn_rate_percent"))


COUNTRY_SCORECARD_SQL = f"""
WITH inv AS (SELECT customer_id, COUNT(*) AS orders, SUM(total) AS spent, MAX(invoice_date) AS last_purchase
             FROM invoice GROUP BY customer_id),
lr AS (SELECT i.customer_id, SUM(l.unit_price * l.quantity) AS line_revenue
       FROM invoice i JOIN invoice_line l ON l.invoice_id = i.invoice_id GROUP BY i.customer_id),
c AS (SELECT s.customer_id, s.country, inv.orders, inv.spent, inv.last_purchase, lr.line_revenue
      FROM shopper s LEFT JOIN inv ON inv.customer_id = s.customer_id LEFT JOIN lr ON lr.customer_id = s.customer_id),
g AS (SELECT country, COUNT(*) AS customers, COUNT(last_purchase) AS buyers,
             CAST(COALESCE(SUM(spent), 0) AS DECIMAL(38,2)) AS invoice_revenue,
             CAST(COALESCE(SUM(line_revenue), 0) AS DECIMAL(38,2)) AS line_revenue,
             CAST(SUM(CASE WHEN last_purchase IS NULL OR last_purchase < {CHURN_CUTOFF_SQL} THEN 1 ELSE 0 END) AS BIGINT)
               AS churned_customers
      FROM c GROUP BY country)
SELECT *, {percent_sql('churned_customers', 'customers')} AS churn_rate_percent FROM g
"""

# ---------------------------------------------------------------------------
# Buyers with lines


def _buyer_invoices(store: Store, *shopper_cols: str) -> DataFrame:
    """One row per (customer, invoice id) with lines: date and line totals over its rows."""
    rows = _invoices_with_lines(store, store.shopper.select("customer_id", *shopper_cols))
    return (rows.groupBy("customer_id", *shopper_cols, "invoice_id")
            .agg(F.min("invoice_date").alias("first_date"), F.max("invoice_date").alias("last_date"),
                 F.sum("line_rows").alias("line_rows"), F.sum("line_revenue").alias("revenue"),
                 F.sum("line_quantity").alias("quantity")))


def _buyer_summary(store: Store, *shopper_cols: str) -> DataFrame:
    """Per customer with lines: distinct invoices, line rows, revenue, units, first and last purchase."""
    return (_buyer_invoices(store, *shopper_cols)
            .groupBy("customer_id", *shopper_cols)
            .agg(F.count(F.lit(1)).alias("total_orders"), F.sum("line_rows").alias("line_rows"),
                 F.sum("revenue").alias("total_spent"), F.sum("quantity").alias("quantity"),
                 F.min("first_date").alias("first_purchase"), F.max("last_date").alias("last_purchase")))


def regional_churn(store: Store, months: int = 3) -> DataFrame:
    """Per customer country, over buyers with lines: churn and mean orders and spend."""
    cutoff = churn_cutoff(store.invoice, months)
    per = _buyer_summary(store, "country")
    agg = (per.groupBy("country")
           .agg(F.count(F.lit(1)).alias("total_customers"),
                F.sum(F.when(F.col("last_purchase") < cutoff, 1).otherwise(0)).cast("bigint").alias("churned_customers"),
                exact_mean("total_orders").alias("avg_order_count"),
                exact_mean("total_spent").alias("avg_spending")))
    return (agg.select("country", "total_customers", "churned_customers",
                       percent("churned_customers", "total_customers").alias("churn_rate_percent"),
                       "avg_order_count", "avg_spending")
            .orderBy(F.desc_nulls_last("churn_rate_percent")))


REGIONAL_CHURN_SQL = f"""
WITH c AS (
  SELECT s.customer_id, s.country, COUNT(DISTINCT i.invoice_id) AS total_orders,
         SUM(l.unit_price * l.quantity) AS total_spent, MAX(i.invoice_date) AS last_purchase
  FROM shopper s JOIN invoice i ON i.customer_id = s.customer_id JOIN invoice_line l ON l.invoice_id = i.invoice_id
  GROUP BY s.customer_id, s.country),
g AS (SELECT country, COUNT(*) AS total_customers,
             CAST(SUM(CASE WHEN last_purchase < {CHURN_CUTOFF_SQL} THEN 1 ELSE 0 END) AS BIGINT) AS churned_customers,
             SUM(total_orders) AS so, COUNT(total_orders) AS co, SUM(total_spent) AS ss, COUNT(total_spent) AS cs
      FROM c GROUP BY country)
SELECT country, total_customers, churned_customers,
       {percent_sql('churned_customers', 'total_customers')} AS churn_rate_percent,
       {ratio_sql('so', 'co')} AS avg_order_count, {ratio_sql('ss', 'cs')} AS avg_spending
FROM g ORDER BY churn_rate_percent DESC
"""


def churn_risk_by_country(store: Store, months: int = 3) -> DataFrame:
    """Per shopper country over every shopper; never-buyers count as not churned.

    ``avg_orders`` includes never-buyers as zero; ``avg_spending`` skips
    customers with no priced line.
    """
    cutoff = churn_cutoff(store.invoice, months)
    rows = (store.invoice.select("invoice_id", "customer_id", "invoice_date")
            .where(F.col("customer_id").isNotNull())
            .join(line_totals_per_invoice(store).select("invoice_id", "line_revenue"), "invoice_id", "left"))
    per_invoice = (rows.groupBy("customer_id", "invoice_id")
                   .agg(F.sum("line_revenue").alias("revenue"), F.max("invoice_date").alias("last_date")))
    per_customer = (per_invoice.groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("spent"),
                         F.max("last_date").alias("last_purchase")))
    base = store.shopper.select("customer_id", "country").join(per_customer, "customer_id", "left")
    churned = F.when(F.col("last_purchase") < cutoff, 1).otherwise(0)
    agg = (base.groupBy("country")
           .agg(F.count(F.lit(1)).alias("total_customers"),
                F.sum(churned).cast("bigint").alias("churned_customers"),
                exact_mean(F.coalesce("orders", F.lit(0))).alias("avg_orders"),
                exact_mean("spent").alias("avg_spending")))
    return agg.select("country", "total_customers", "churned_customers", "avg_orders", "avg_spending",
                      percent("churned_customers", "total_customers").alias("churn_rate_percent"))


CHURN_RISK_BY_COUNTRY_SQL = f"""
WITH c AS (
  SELECT s.customer_id, s.country, COUNT(DISTINCT i.invoice_id) AS total_orders,
         SUM(l.unit_price * l.quantity) AS total_spent, MAX(i.invoice_date) AS last_purchase
  FROM shopper s LEFT JOIN invoice i ON i.customer_id = s.customer_id
  LEFT JOIN invoice_line l ON l.invoice_id = i.invoice_id
  GROUP BY s.customer_id, s.country),
g AS (SELECT country, COUNT(*) AS total_customers,
             CAST(SUM(CASE WHEN last_purchase < {CHURN_CUTOFF_SQL} THEN 1 ELSE 0 END) AS BIGINT) AS churned_customers,
             SUM(total_orders) AS so, SUM(total_spent) AS ss, COUNT(total_spent) AS cs
      FROM c GROUP BY country)
SELECT country, total_customers, churned_customers, {ratio_sql('so', 'total_customers')} AS avg_orders,
       {ratio_sql('ss', 'cs')} AS avg_spending,
       {percent_sql('churned_customers', 'total_customers')} AS churn_rate_percent
FROM g
"""


def customer_lifetime_value(store: Store, months: int = 3) -> DataFrame:
    """One historical row per buyer with lines: tenure, orders, spend, order value, churn flag."""
    cutoff = churn_cutoff(store.invoice, months)
    per = _buyer_summary(store, "country")
    return (per.select(
        "customer_id", "country", "first_purchase", "last_purchase",
        F.datediff(F.to_date("last_purchase"), F.to_date("first_purchase")).cast("int").alias("tenure_days"),
        F.col("total_orders").cast("bigint"), F.col("total_spent").cast(SUM_TYPE),
        exact_ratio("total_spent", "total_orders").alias("avg_order_value"),
        F.when(F.col("last_purchase") < cutoff, 1).otherwise(0).cast("int").alias("is_churned"))
        .orderBy(F.desc_nulls_last("total_spent")))


CUSTOMER_LIFETIME_VALUE_SQL = f"""
WITH c AS (
  SELECT s.customer_id, s.country, MIN(i.invoice_date) AS first_purchase, MAX(i.invoice_date) AS last_purchase,
         COUNT(DISTINCT i.invoice_id) AS total_orders, SUM(l.unit_price * l.quantity) AS total_spent
  FROM shopper s JOIN invoice i ON i.customer_id = s.customer_id JOIN invoice_line l ON l.invoice_id = i.invoice_id
  GROUP BY s.customer_id, s.country)
SELECT customer_id, country, first_purchase, last_purchase,
       CAST(date_diff('day', CAST(first_purchase AS DATE), CAST(last_purchase AS DATE)) AS INTEGER) AS tenure_days,
       total_orders, CAST(total_spent AS DECIMAL(38,2)) AS total_spent,
       {ratio_sql('total_spent', 'total_orders')} AS avg_order_value,
       CAST(CASE WHEN last_purchase < {CHURN_CUTOFF_SQL} THEN 1 ELSE 0 END AS INTEGER) AS is_churned
FROM c ORDER BY total_spent DESC
"""


def churned_customer_profile(store: Store, months: int = 3) -> DataFrame:
    """Churned versus active buyers: mean tenure, orders, spend and order value."""
    clv = customer_lifetime_value(store, months)
    return (clv.groupBy("is_churned")
            .agg(F.count(F.lit(1)).alias("customers"),
                 exact_mean("tenure_days").alias("avg_tenure_days"),
                 exact_mean("total_orders").alias("avg_orders"),
                 exact_mean("total_spent").alias("avg_spent"),
                 exact_mean("avg_order_value").alias("avg_order_value")))


def tenure_cohort_comparison(store: Store, years: int = 3, order_grain: str = "line") -> DataFrame:
    """Long-term versus new buyers: mean orders, spend, order value and basket size.

    With the default ``order_grain='line'`` an "order" is a joined invoice
    line, so order value is revenue per line and basket size is units per
    line.  ``order_grain='invoice'`` counts distinct invoices instead.  Each customer's ratios are rounded to 2 places before
    they are averaged, and the averages are rounded again.
    """
    if order_grain not in ("line", "invoice"):
        raise ValueError("order_grain must be 'line' or 'invoice'")
    per = _buyer_summary(store)
    k = F.col("line_rows") if order_grain == "line" else F.col("total_orders")
    tenure_cut = years_before(newest_invoice_date(store.invoice), years)
    typed = per.select(
        F.when(F.col("first_purchase") <= tenure_cut, "Long-Term").otherwise("New").alias("customer_type"),
        k.alias("k"), F.col("total_spent").alias("spent"),
        exact_ratio("total_spent", k).alias("aov"), exact_ratio("quantity", k).alias("basket"))
    return (typed.groupBy("customer_type")
            .agg(exact_mean("k").alias("avg_order_count"), exact_mean("spent").alias("avg_spending"),
                 exact_mean("aov").alias("avg_order_value"), exact_mean("basket").alias("avg_basket_size")))


TENURE_COHORT_COMPARISON_SQL = f"""
WITH c AS (
  SELECT s.customer_id, COUNT(*) AS k, MIN(i.invoice_date) AS first_purchase,
         SUM(l.unit_price * l.quantity) AS spent, SUM(l.quantity) AS qty
  FROM shopper s JOIN invoice i ON i.customer_id = s.customer_id JOIN invoice_line l ON l.invoice_id = i.invoice_id
  GROUP BY s.customer_id),
t AS (SELECT CASE WHEN first_purchase <= (SELECT MAX(invoice_date) FROM invoice) - INTERVAL 3 YEAR
                  THEN 'Long-Term' ELSE 'New' END AS customer_type,
             k, spent, {ratio_sql('spent', 'k')} AS aov, {ratio_sql('qty', 'k')} AS basket FROM c)
SELECT customer_type, {ratio_sql('SUM(k)', 'COUNT(k)')} AS avg_order_count,
       {ratio_sql('SUM(spent)', 'COUNT(spent)')} AS avg_spending,
       {ratio_sql('SUM(aov)', 'COUNT(aov)')} AS avg_order_value,
       {ratio_sql('SUM(basket)', 'COUNT(basket)')} AS avg_basket_size
FROM t GROUP BY customer_type
"""

# ---------------------------------------------------------------------------
# Month-by-month views


def _customer_months(store: Store) -> DataFrame:
    """Distinct (customer, first day of invoice month) over invoices of known shoppers."""
    return (store.invoice.join(store.shopper.select("customer_id"), "customer_id", "left_semi")
            .select("customer_id", month_start("invoice_date").alias("month"))
            .distinct())


def _month_index(c: Column) -> Column:
    return F.year(c) * 12 + F.month(c)


def monthly_churn_history(store: Store, months: int = 3) -> DataFrame:
    """Churn as it stood at 00:00 on the first day of every month.

    A customer is known at a month start once they have an earlier invoice,
    and active when they bought in one of the ``months`` months before it, so
    each (customer, month) contributes to a fixed number of later month starts.
    """
    cm = _customer_months(store)
    firsts = cm.groupBy("customer_id").agg(F.min("month").alias("first_month"))
    new_per_month = firsts.groupBy(F.col("first_month").alias("month")).agg(F.count(F.lit(1)).alias("new"))
    span = cm.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    known = (calendar.join(new_per_month, "month", "left")
             .select("month", F.coalesce(F.sum("new").over(running), F.lit(0)).alias("customers")))
    active = (cm.select("customer_id",
                        F.explode(F.array(*[F.add_months("month", k) for k in range(1, months + 1)])).alias("month"))
              .distinct().groupBy("month").agg(F.count(F.lit(1)).alias("active")))
    out = known.join(active, "month", "left").select(
        "month", F.col("customers").cast("bigint"),
        (F.col("customers") - F.coalesce("active", F.lit(0))).cast("bigint").alias("churned_customers"))
    return out.select("month", "customers", "churned_customers",
                      percent("churned_customers", "customers").alias("churn_rate_percent"))


MONTHLY_CHURN_HISTORY_SQL = f"""
WITH inv AS (SELECT i.customer_id, i.invoice_date FROM invoice i WHERE i.customer_id IN (SELECT customer_id FROM shopper)),
cal AS (SELECT CAST(m AS DATE) AS month FROM (SELECT unnest(generate_series(
          date_trunc('month', MIN(invoice_date)), date_trunc('month', MAX(invoice_date)), INTERVAL 1 MONTH)) AS m FROM inv)),
st AS (SELECT cal.month, inv.customer_id, MAX(inv.invoice_date) AS last_before
       FROM cal JOIN inv ON inv.invoice_date < cal.month GROUP BY cal.month, inv.customer_id),
g AS (SELECT cal.month, COUNT(st.customer_id) AS customers,
             COUNT(CASE WHEN st.last_before < cal.month - INTERVAL 3 MONTH THEN 1 END) AS churned_customers
      FROM cal LEFT JOIN st ON st.month = cal.month GROUP BY cal.month)
SELECT month, customers, churned_customers, {percent_sql('churned_customers', 'customers')} AS churn_rate_percent FROM g
"""


def cohort_retention(store: Store) -> DataFrame:
    """Share of each first-purchase-month cohort buying in each later month."""
    cm = _customer_months(store)
    cohorts = cm.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    offset = (_month_index(F.col("month")) - _month_index(F.col("cohort_month"))).cast("int")
    active = (cm.join(cohorts, "customer_id")
              .groupBy("cohort_month", offset.alias("month_offset"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    return (active.join(sizes, "cohort_month")
            .select("cohort_month", "month_offset", "cohort_size", "active_customers",
                    percent("active_customers", "cohort_size").alias("retention_percent")))


COHORT_RETENTION_SQL = f"""
WITH cm AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', invoice_date) AS DATE) AS month
            FROM invoice WHERE customer_id IN (SELECT customer_id FROM shopper)),
co AS (SELECT customer_id, MIN(month) AS cohort_month FROM cm GROUP BY customer_id),
sz AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM co GROUP BY cohort_month),
a AS (SELECT co.cohort_month,
             CAST((year(cm.month) * 12 + month(cm.month)) - (year(co.cohort_month) * 12 + month(co.cohort_month)) AS INTEGER)
               AS month_offset, COUNT(*) AS active_customers
      FROM cm JOIN co USING (customer_id) GROUP BY 1, 2)
SELECT a.cohort_month, a.month_offset, sz.cohort_size, a.active_customers,
       {percent_sql('a.active_customers', 'sz.cohort_size')} AS retention_percent
FROM a JOIN sz USING (cohort_month)
"""


def new_vs_returning_monthly(store: Store) -> DataFrame:
    """Per month: new and returning buyers and the invoiced revenue of each group."""
    cmr = (store.invoice.where(F.col("customer_id").isNotNull())
           .groupBy("customer_id", month_start("invoice_date").alias("month"))
           .agg(F.sum("total").alias("revenue")))
    firsts = cmr.groupBy("customer_id").agg(F.min("month").alias("first_month"))
    is_new = F.col("month") == F.col("first_month")
    return (cmr.join(firsts, "customer_id").groupBy("month")
            .agg(F.sum(F.when(is_new, 1).otherwise(0)).cast("bigint").alias("new_customers"),
                 F.sum(F.when(is_new, 0).otherwise(1)).cast("bigint").alias("returning_customers"),
                 money_sum_or_zero(F.when(is_new, F.col("revenue"))).alias("new_revenue"),
                 money_sum_or_zero(F.when(~is_new, F.col("revenue"))).alias("returning_revenue")))


NEW_VS_RETURNING_MONTHLY_SQL = """
WITH cmr AS (SELECT customer_id, CAST(date_trunc('month', invoice_date) AS DATE) AS month, SUM(total) AS revenue
             FROM invoice WHERE customer_id IS NOT NULL GROUP BY 1, 2),
f AS (SELECT customer_id, MIN(month) AS first_month FROM cmr GROUP BY 1)
SELECT month, CAST(SUM(CASE WHEN month = first_month THEN 1 ELSE 0 END) AS BIGINT) AS new_customers,
       CAST(SUM(CASE WHEN month = first_month THEN 0 ELSE 1 END) AS BIGINT) AS returning_customers,
       CAST(COALESCE(SUM(CASE WHEN month = first_month THEN revenue END), 0) AS DECIMAL(38,2)) AS new_revenue,
       CAST(COALESCE(SUM(CASE WHEN month <> first_month THEN revenue END), 0) AS DECIMAL(38,2)) AS returning_revenue
FROM cmr JOIN f USING (customer_id) GROUP BY month
"""


def customer_profile(store: Store, months: int = 3, years: int = 3) -> DataFrame:
    """One row per shopper: filled company, order history, favourite genre, churn and tenure class."""
    newest = newest_invoice_date(store.invoice)
    per_genre = (dealt(invoice_lines(store, store.shopper.select("customer_id")), "customer_id")
                 .groupBy("customer_id", "track_id").agg(F.sum("revenue").alias("revenue"))
                 .join(catalogue_tracks(store, genre=True), "track_id")
                 .groupBy("customer_id", "genre_name").agg(F.sum("revenue").alias("revenue")))
    favourite = (keep_top_per_group(per_genre, ["customer_id"],
                                    [F.desc_nulls_last("revenue"), F.asc("genre_name")], 1)
                 .select("customer_id", F.col("genre_name").alias("favourite_genre")))
    base = (_all_shoppers_with_history(store, "country", "company")
            .join(favourite, "customer_id", "left"))
    return base.select(
        "customer_id", "country", F.coalesce("company", F.lit("N/A")).alias("company"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("spent", F.lit(0)).cast(SUM_TYPE).alias("spent"),
        "last_purchase", "favourite_genre",
        _churned_or_never(churn_cutoff(store.invoice, months)).cast("int").alias("is_churned"),
        F.when(F.col("first_purchase").isNull(), None)
        .when(F.col("first_purchase") <= years_before(newest, years), "Long-Term")
        .otherwise("New").alias("customer_type"))


CHURNED_CUSTOMER_PROFILE_SQL = f"""
WITH c AS ({CUSTOMER_LIFETIME_VALUE_SQL})
SELECT is_churned, COUNT(*) AS customers, {ratio_sql('SUM(tenure_days)', 'COUNT(tenure_days)')} AS avg_tenure_days,
       {ratio_sql('SUM(total_orders)', 'COUNT(total_orders)')} AS avg_orders,
       {ratio_sql('SUM(total_spent)', 'COUNT(total_spent)')} AS avg_spent,
       {ratio_sql('SUM(avg_order_value)', 'COUNT(avg_order_value)')} AS avg_order_value
FROM c GROUP BY is_churned
"""

CUSTOMER_PROFILE_SQL = f"""
WITH inv AS (SELECT customer_id, COUNT(*) AS orders, SUM(total) AS spent, MAX(invoice_date) AS last_purchase,
                    MIN(invoice_date) AS first_purchase FROM invoice GROUP BY customer_id),
gr AS (SELECT i.customer_id, g.name AS genre_name, SUM(l.unit_price * l.quantity) AS revenue
       FROM invoice i JOIN invoice_line l ON l.invoice_id = i.invoice_id JOIN track t ON t.track_id = l.track_id
       JOIN genre g ON g.genre_id = t.genre_id GROUP BY 1, 2),
fav AS (SELECT customer_id, genre_name FROM gr
        QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY revenue DESC NULLS LAST, genre_name) = 1)
SELECT s.customer_id, s.country, COALESCE(s.company, 'N/A') AS company, COALESCE(inv.orders, 0) AS orders,
       CAST(COALESCE(inv.spent, 0) AS DECIMAL(38,2)) AS spent, inv.last_purchase, fav.genre_name AS favourite_genre,
       CAST(CASE WHEN inv.last_purchase IS NULL OR inv.last_purchase < {CHURN_CUTOFF_SQL} THEN 1 ELSE 0 END AS INTEGER)
         AS is_churned,
       CASE WHEN inv.first_purchase IS NULL THEN NULL
            WHEN inv.first_purchase <= (SELECT MAX(invoice_date) FROM invoice) - INTERVAL 3 YEAR THEN 'Long-Term'
            ELSE 'New' END AS customer_type
FROM shopper s LEFT JOIN inv ON inv.customer_id = s.customer_id LEFT JOIN fav ON fav.customer_id = s.customer_id
"""


def churn_risk_factors(store: Store, months: int = 3, years: int = 3) -> DataFrame:
    """How often customers with a given trait churn, against all customers: country, tenure, repeat buying, breadth of taste.

    Covers shoppers who bought before the cut-off, and judges their traits by
    those purchases only.  Churned are those without an invoice from the
    cut-off on.  ``lift`` is a trait's churn rate over that of all these
    customers, NULL if nobody churned.  All traits are compared in one pass.
    """
    newest = newest_invoice_date(store.invoice)
    before = F.col("invoice_date") < churn_cutoff(store.invoice, months)
    history = (store.invoice.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
               .agg(F.min("invoice_date").alias("first"), F.count_distinct(F.when(before, F.col("invoice_id"))).alias("orders"),
                    F.max(F.when(before, 0).otherwise(1)).alias("came_back")).where("orders > 0"))
    genres = catalogue_tracks(store, genre=True).select("track_id", "genre_id")
    bought = dealt(invoice_lines(store).where(before & F.col("customer_id").isNotNull()).select("customer_id", "track_id"), "customer_id").distinct()
    taste = bought.join(genres, "track_id").groupBy("customer_id").agg(F.count_distinct("genre_id").alias("genres"))
    customers = (store.shopper.select("customer_id", "country").join(history, "customer_id").join(taste, "customer_id", "left"))
    traits = {
        "country": F.col("country"),
        "customer_type": F.when(F.col("first") <= years_before(newest, years), "Long-Term").otherwise("New"),
        "repeat_buyer": F.when(F.col("orders") >= 2, "yes").otherwise("no"),
        "multi_genre": F.when(F.col("genres") >= 3, "yes").otherwise("no"),
    }
    trait = F.explode(F.array(*(F.struct(F.lit(name).alias("factor"), value.alias("value")) for name, value in traits.items())))
    counts = (customers.select(trait.alias("trait"), (1 - F.col("came_back")).alias("churned"))
              .groupBy("trait.factor", "trait.value").agg(F.count(F.lit(1)).alias("customers"), F.sum("churned").alias("churned_customers")))
    # Each factor's values cover the same customers, so any factor has the totals.
    every = Window.partitionBy("factor")
    counts = counts.withColumns({"all": F.sum("customers").over(every), "all_churned": F.sum("churned_customers").over(every)})
    big = "decimal(38,0)"
    return counts.select("factor", "value", "customers", "churned_customers",
                         percent("churned_customers", "customers").alias("churn_rate_percent"),
                         exact_ratio((F.col("churned_customers").cast("decimal(18,0)") * F.col("all").cast("decimal(18,0)")).cast(big),
                                     (F.col("customers").cast("decimal(18,0)") * F.col("all_churned").cast("decimal(18,0)")).cast(big)).alias("lift"))


CHURN_RISK_FACTORS_SQL = f"""
WITH b AS (SELECT * FROM invoice WHERE invoice_date < {CHURN_CUTOFF_SQL}),
h AS (SELECT s.customer_id, s.country, MIN(b.invoice_date) AS first, COUNT(DISTINCT b.invoice_id) AS orders,
             CASE WHEN s.customer_id IN (SELECT customer_id FROM invoice WHERE customer_id IS NOT NULL AND invoice_date >= {CHURN_CUTOFF_SQL})
                  THEN 0 ELSE 1 END AS churned
      FROM shopper s JOIN b ON b.customer_id = s.customer_id GROUP BY 1, 2),
g AS (SELECT b.customer_id, COUNT(DISTINCT g.genre_id) AS genres FROM b JOIN invoice_line l ON l.invoice_id = b.invoice_id
      JOIN track t ON t.track_id = l.track_id JOIN genre g ON g.genre_id = t.genre_id GROUP BY 1),
f AS (SELECT 'country' AS factor, country AS value, churned FROM h
      UNION ALL SELECT 'customer_type', CASE WHEN first <= (SELECT MAX(invoice_date) FROM invoice) - INTERVAL 3 YEAR
                                             THEN 'Long-Term' ELSE 'New' END, churned FROM h
      UNION ALL SELECT 'repeat_buyer', CASE WHEN orders >= 2 THEN 'yes' ELSE 'no' END, churned FROM h
      UNION ALL SELECT 'multi_genre', CASE WHEN genres >= 3 THEN 'yes' ELSE 'no' END, churned FROM h LEFT JOIN g USING (customer_id)),
c AS (SELECT factor, value, COUNT(*) AS customers, CAST(SUM(churned) AS BIGINT) AS churned_customers FROM f GROUP BY 1, 2)
SELECT *, {percent_sql("churned_customers", "customers")} AS churn_rate_percent,
       {ratio_sql("churned_customers * (SELECT COUNT(*) FROM h)", "customers * (SELECT SUM(churned) FROM h)")} AS lift FROM c
"""
