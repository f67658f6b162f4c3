"""Upkeep of the stored tables: merge double accounts, erase old personal data, repair country names,
fill release years and share out customers among support agents.

Every job writes the tables that it changes as new versions below a base folder
and returns a report.  Run on its own output, none of them changes anything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.calendar import newest_invoice_date, years_before
from encore.functions.indexing import dense_codes
from encore.session import settled
from encore.sources.snapshots import write_version
from encore.sources.store import SCHEMAS

ERASED = "Erased"
#: Country names that mean the same as another one, both in lower case; and how standard names are written where it isn't left to the majority.
SAME_COUNTRY = {"united states": "usa"}
STANDARD_NAMES = {"usa": "USA"}
SUPPORT_TITLE = "Sales Support Agent"


def _trimmed(text: str) -> Column:
    """Without surrounding white space of any script; NULL if nothing is left."""
    return F.nullif(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""), F.lit(""))


def merge_accounts(shopper: DataFrame, invoice: DataFrame, base: str) -> DataFrame:
    """Merge customers who registered twice, matched by email, into the account with the smallest id.

    Emails match without regard to case and surrounding white space; a missing
    or blank one matches nothing.  The surviving row keeps its values, and takes
    those it lacks from the merged accounts, by ascending id.

    Writes ``customer``, ``invoice`` (all rows, with surviving ids) and
    ``replaced`` (each merged id with its survivor) below ``base``.  Returns the
    accounts with ``accounts``, the rows merged into each, and ``invoices``.
    """
    keyed = shopper.select("customer_id", F.lower(_trimmed("email")).alias("email_key")).where(F.col("email_key").isNotNull())
    double = (keyed.groupBy("email_key").agg(F.min("customer_id").alias("survivor"), F.count(F.lit(1)).alias("n")).where("n > 1")
              .select("email_key", "survivor"))
    replaced = write_version(keyed.join(double, "email_key").where("customer_id <> survivor").select("customer_id", "survivor"), f"{base}/replaced")

    def surviving(table: DataFrame) -> DataFrame:
        return table.join(replaced, "customer_id", "left").withColumn("survivor", F.coalesce("survivor", "customer_id"))

    values = [c for c in SCHEMAS["shopper"].fieldNames() if c != "customer_id"]
    # Rows without the value have no place in the order, so the first that has it is taken.
    merged = surviving(shopper).groupBy(F.col("survivor")).agg(
        *(F.min_by(c, F.when(F.col(c).isNotNull(), F.col("customer_id"))).alias(c) for c in values), F.count(F.lit(1)).alias("accounts"))
    merged = settled(merged.withColumnRenamed("survivor", "customer_id"))
    write_version(merged.drop("accounts"), f"{base}/customer")
    columns = SCHEMAS["invoice"].fieldNames()
    invoices = write_version(surviving(invoice).withColumn("customer_id", F.col("survivor")).select(*columns), f"{base}/invoice")
    counts = invoices.groupBy("customer_id").agg(F.count(F.lit(1)).alias("invoices"))
    return (merged.join(counts, "customer_id", "left")
            .select("customer_id", *values, "accounts", F.coalesce("invoices", F.lit(0)).alias("invoices")))


CUSTOMER_ACCOUNT_MERGE_SQL = """
WITH k AS (SELECT *, NULLIF(lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')), '') AS email_key FROM shopper),
s AS (SELECT *, CASE WHEN email_key IS NULL THEN customer_id ELSE MIN(customer_id) OVER (PARTITION BY email_key) END AS survivor FROM k),
n AS (SELECT s.survivor, COUNT(*) AS invoices FROM invoice i JOIN s ON s.customer_id = i.customer_id GROUP BY 1)
SELECT survivor AS customer_id, """ + ", ".join(
    f"arg_min({c}, customer_id) FILTER ({c} IS NOT NULL) AS {c}" for c in SCHEMAS["shopper"].fieldNames()[1:]) + """,
       COUNT(*) AS accounts, COALESCE(ANY_VALUE(n.invoices), 0) AS invoices
FROM s LEFT JOIN n USING (survivor) GROUP BY survivor
"""


def erase_lapsed(shopper: DataFrame, invoice: DataFrame, base: str, years: int = 3) -> DataFrame:
    """Erase the personal data of customers whose last purchase is over ``years`` calendar years before the newest invoice.

    Place and country stay, and so does every sales figure.  Never-buyers are
    not lapsed.  Writes ``customer`` and ``invoice`` below ``base`` and returns
    the customers with ``erased``.
    """
    limit = years_before(newest_invoice_date(invoice), years)
    lapsed = settled(invoice.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.max("invoice_date").alias("last"))
                     .where(F.col("last") < limit).join(shopper.select("customer_id"), "customer_id", "left_semi")
                     .select("customer_id", F.lit(True).alias("erased")))
    new = {c: F.lit(ERASED) for c in ("first_name", "last_name", "address")} | {c: F.lit(None) for c in ("company", "postal_code", "phone", "fax")}
    new["email"] = F.concat(F.lit("erased-"), F.col("customer_id").cast("string"))

    def replaced(table: DataFrame, values: dict[str, Column]) -> DataFrame:
        marked = table.join(lapsed, "customer_id", "left").withColumn("erased", F.coalesce("erased", F.lit(False)))
        return marked.select(*(F.when(F.col("erased"), values[c]).otherwise(F.col(c)).alias(c) if c in values else c for c in table.columns), "erased")

    customers = settled(replaced(shopper, new))
    write_version(customers.drop("erased"), f"{base}/customer")
    billed = replaced(invoice, {"billing_address": F.lit(ERASED), "billing_postal_code": F.lit(None)})
    write_version(billed.drop("erased"), f"{base}/invoice")
    return customers


LAPSED_CUSTOMER_ERASURE_SQL = """
WITH l AS (SELECT customer_id FROM invoice WHERE customer_id IS NOT NULL GROUP BY 1
           HAVING MAX(invoice_date) < (SELECT MAX(invoice_date) FROM invoice) - INTERVAL 3 YEAR),
s AS (SELECT s.*, l.customer_id IS NOT NULL AS erased FROM shopper s LEFT JOIN l ON l.customer_id = s.customer_id)
SELECT customer_id, CASE WHEN erased THEN 'Erased' ELSE first_name END AS first_name,
       CASE WHEN erased THEN 'Erased' ELSE last_name END AS last_name, CASE WHEN NOT erased THEN company END AS company,
       CASE WHEN erased THEN 'Erased' ELSE address END AS address, city, state, country,
       CASE WHEN NOT erased THEN postal_code END AS postal_code, CASE WHEN NOT erased THEN phone END AS phone,
       CASE WHEN NOT erased THEN fax END AS fax, CASE WHEN erased THEN 'erased-' || customer_id ELSE email END AS email, erased
FROM s
"""


def repair_country_names(shopper: DataFrame, invoice: DataFrame, base: str) -> DataFrame:
    """Write each country the same way in customers and invoices.

    Names that differ only in case and surrounding white space, or that
    ``SAME_COUNTRY`` lists, are one country.  It gets the name that most rows
    carry, ties to the smaller one, unless ``STANDARD_NAMES`` sets it.  Missing
    and blank names stay.  Writes ``customer`` and ``invoice`` below ``base``;
    returns each stored name with its standard and the rows that carry it.
    """
    zero, one = F.lit(0), F.lit(1)
    carried = shopper.select(F.col("country").alias("stored_name"), one.alias("c"), zero.alias("i")).union(
        invoice.select("billing_country", zero, one))
    names = (carried.groupBy("stored_name").agg(F.sum("c").alias("customers"), F.sum("i").alias("invoices"))
             .withColumn("name", _trimmed("stored_name")).where(F.col("name").isNotNull()))
    key = F.lower("name")
    for other, name in SAME_COUNTRY.items():
        key = F.when(key == other, name).otherwise(key)
    # From here on there is one row per name, not per customer.
    names = settled(names.withColumn("key", key))
    totals = names.groupBy("key", "name").agg(F.sum(F.col("customers") + F.col("invoices")).alias("n"))
    standard = totals.groupBy("key").agg(F.min_by("name", F.struct(-F.col("n"), F.col("name"))).alias("standard_name"))
    for name, written in STANDARD_NAMES.items():
        standard = standard.withColumn("standard_name", F.when(F.col("key") == name, written).otherwise(F.col("standard_name")))
    names = settled(names.join(standard, "key").select("stored_name", "standard_name", "customers", "invoices"))

    def repaired(table: DataFrame, column: str) -> DataFrame:
        to = names.where("stored_name <> standard_name").select(F.col("stored_name").alias("__stored"), "standard_name")
        fixed = table.join(to, F.col(column) == F.col("__stored"), "left").withColumn(column, F.coalesce("standard_name", column))
        return fixed.select(*table.columns)

    write_version(repaired(shopper, "country"), f"{base}/customer")
    write_version(repaired(invoice, "billing_country"), f"{base}/invoice")
    return names


COUNTRY_NAME_REPAIR_SQL = """
WITH r AS (SELECT country AS stored_name, 1 AS c, 0 AS i FROM shopper UNION ALL SELECT billing_country, 0, 1 FROM invoice),
n AS (SELECT stored_name, regexp_replace(stored_name, '^\\s+|\\s+$', '', 'g') AS name, CAST(SUM(c) AS BIGINT) AS customers,
             CAST(SUM(i) AS BIGINT) AS invoices FROM r GROUP BY 1),
k AS (SELECT *, CASE WHEN lower(name) = 'united states' THEN 'usa' ELSE lower(name) END AS key FROM n WHERE name <> ''),
t AS (SELECT key, name, ROW_NUMBER() OVER (PARTITION BY key ORDER BY SUM(customers + invoices) DESC, name) AS place
      FROM k GROUP BY key, name)
SELECT k.stored_name, CASE WHEN k.key = 'usa' THEN 'USA' ELSE t.name END AS standard_name, k.customers, k.invoices
FROM k JOIN t ON t.key = k.key AND t.place = 1
"""


def fill_release_years(album: DataFrame, album_release: DataFrame, base: str) -> DataFrame:
    """Each album with the year of its first edition, from the labels' feed.

    A date counts if it reads YYYY, YYYY-MM or YYYY-MM-DD, apart from blanks
    around it, and exists in the calendar; later editions are reissues.  Writes
    ``album`` and, with a reason each, the feed rows that can't be used
    (``rejected``) below ``base``.
    """
    text = F.trim("release_date")
    full = F.when(text.rlike(r"\A[0-9]{4}(-[0-9]{2}){0,2}\z") & ~text.startswith("0000"), F.concat(text, F.substring(F.lit("-01-01"), F.length(text) - 3, F.lit(6))))
    albums = album.select(F.col("album_id").alias("known_id")).distinct()
    reason = (F.when(F.col("album_id").isNull(), "no album id").when(F.col("known_id").isNull(), "unknown album")
              .when(F.col("release_date").isNull(), "no date").when(F.col("released").isNull(), "unusable date"))
    feed = settled(album_release.withColumn("released", full.try_cast("date")).join(albums, F.col("album_id") == F.col("known_id"), "left")
                   .withColumn("reason", reason).select(*album_release.columns, "released", "reason"))
    write_version(feed.where(F.col("reason").isNotNull()).drop("released"), f"{base}/rejected")
    years = feed.where(F.col("reason").isNull()).groupBy("album_id").agg(F.min(F.year("released")).alias("ReleaseYear"))
    return write_version(album.select("album_id", "title", "artist_id").join(years, "album_id", "left"), f"{base}/album")


ALBUM_RELEASE_YEAR_FILL_SQL = """
WITH f AS (SELECT album_id, trim(release_date, ' ') AS d FROM album_release),
u AS (SELECT album_id, CASE WHEN regexp_full_match(d, '[0-9]{4}(-[0-9]{2}){0,2}') AND d NOT LIKE '0000%'
                            THEN TRY_CAST(d || substr('-01-01', length(d) - 3) AS DATE) END AS released FROM f)
SELECT a.album_id, a.title, a.artist_id, CAST(MIN(year(u.released)) AS INTEGER) AS "ReleaseYear"
FROM album a LEFT JOIN u ON u.album_id = a.album_id GROUP BY ALL
"""


def reassign_support(shopper: DataFrame, shopper_support: DataFrame, employee: DataFrame, base: str, title: str = SUPPORT_TITLE) -> DataFrame:
    """Give every customer whose support employee is missing or unknown to an agent, the least busy ones first.

    Agents are the employees with ``title``.  Customers who have a known
    employee keep them.  Think of the agents' loads as columns of different
    height: new customers fill them up from the lowest, so each one's place is
    found from their number alone, without handing them out one by one.  Writes
    the assignment below ``base`` and returns it.
    """
    known = employee.select(F.col("employee_id").alias("support_rep_id")).where("support_rep_id is not null").distinct()
    served = shopper_support.join(known, "support_rep_id", "left_semi").select("customer_id", "support_rep_id")
    customers = settled(shopper.select("customer_id").join(served, "customer_id", "left"))
    loads = customers.groupBy("support_rep_id").agg(F.count(F.lit(1)).alias("load"))
    agents = (employee.where(F.col("title") == title).select(F.col("employee_id").alias("support_rep_id")).distinct()
              .join(loads, "support_rep_id", "left").select(F.coalesce("load", F.lit(0)).alias("load"), "support_rep_id"))
    # Staff only: one row per agent, also on the largest customer table.
    ordered = Window.orderBy("load", "support_rep_id")
    filled = (F.row_number().over(ordered) - 1) * F.col("load") - F.coalesce(F.sum("load").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    plan = agents.select("support_rep_id", filled.alias("joins_at")).agg(
        F.array_sort(F.collect_list(F.struct("joins_at", "support_rep_id"))).alias("plan"))
    # The order among agents of equal load is that of their ids, so sorting keeps it.
    waiting = dense_codes(customers.where(F.col("support_rep_id").isNull()), "customer_id", "number")
    waiting = waiting.withColumn("plan", plan.scalar())
    open_to = F.filter("plan", lambda a: a["joins_at"] <= F.col("number"))
    waiting = waiting.withColumn("open_to", open_to).withColumn("n", F.size("open_to"))
    place = (F.col("number") - F.get("open_to", F.col("n") - 1)["joins_at"]) % F.nullif("n", F.lit(0))
    given = waiting.select("customer_id", F.get("open_to", place.cast("int"))["support_rep_id"].alias("agent"))
    assigned = customers.join(given, "customer_id", "left").select(
        "customer_id", F.coalesce("support_rep_id", "agent").alias("support_rep_id"), F.col("support_rep_id").isNull().alias("reassigned"))
    return write_version(assigned, f"{base}/support")
