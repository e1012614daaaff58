"""Co-purchase rule mining jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.expressions import as_of_lit
from shelfwise.operators import baskets as B
from shelfwise.operators import bundles as BU
from shelfwise.session import run_dir
from shelfwise.sources import sinks
from shelfwise.sources.tables import Tables


def mined_rules(sales: DataFrame, tenants: DataFrame) -> DataFrame:
    """One-to-one rules of active tenants. Baskets and itemsets are stored, so that each is made once."""
    baskets = _stored_baskets(sales, tenants)
    itemsets = sinks.stored(B.frequent_itemsets(baskets), run_dir(sales.sparkSession, "frequent_itemsets"))
    return B.pair_rules(itemsets, baskets)


def _stored_baskets(sales: DataFrame, tenants: DataFrame) -> DataFrame:
    return sinks.stored(B.time_baskets(sales, tenants), run_dir(sales.sparkSession, "time_baskets"))


def _rules(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return mined_rules(t.sales_transactions, t.tenants)


def time_baskets_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return B.time_baskets(t.sales_transactions, t.tenants)


def frequent_itemsets_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return B.frequent_itemsets(_stored_baskets(t.sales_transactions, t.tenants))


def pair_rules_job(spark: SparkSession, root: str) -> DataFrame:
    return _rules(spark, root).drop("n_ab", "n_a")


def select_rules_job(spark: SparkSession, root: str) -> DataFrame:
    return B.select_rules(_rules(spark, root))


def top_rules_job(spark: SparkSession, root: str) -> DataFrame:
    return B.top_rules(B.select_rules(_rules(spark, root)))


def rules_with_names_job(spark: SparkSession, root: str) -> DataFrame:
    return B.rules_with_names(B.select_rules(_rules(spark, root)), Tables(spark, root).products)


def basket_rules_refresh_job(spark: SparkSession, root: str, rules_path: str | None = None) -> DataFrame:
    """Mine and store each active tenant's top rules, replacing only tenants with new rules."""
    rules = B.select_rules(_rules(spark, root)).withColumn("created_at", as_of_lit())
    sinks.replace_tenant_rows(rules, rules_path or run_dir(spark, "association_rules"))
    return rules


TIME_BASKETS_SQL = """
WITH act AS (
  SELECT s.* FROM sales_transactions s
  WHERE s.user_id IN (SELECT id FROM tenants WHERE is_active)
    AND s."timestamp" >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 90 DAY),
busy AS (SELECT user_id FROM act GROUP BY user_id HAVING COUNT(*) >= 50)
SELECT user_id, time_bucket(INTERVAL 5 MINUTE, "timestamp") AS bin_start, COUNT(*)::BIGINT AS row_count,
       list_sort(list_distinct(list(product_id))) AS products
FROM act WHERE user_id IN (SELECT user_id FROM busy)
GROUP BY 1, 2 HAVING COUNT(*) >= 2
"""


FREQUENT_ITEMSETS_SQL = """
WITH b AS (""" + TIME_BASKETS_SQL + """),
nb AS (SELECT user_id, COUNT(*) AS N FROM b GROUP BY user_id),
it AS (SELECT user_id, bin_start, unnest(products) AS item FROM b),
s AS (SELECT user_id, [item] AS items, COUNT(*) AS n FROM it GROUP BY user_id, item),
p AS (SELECT x.user_id, [x.item, y.item] AS items, COUNT(*) AS n FROM it x JOIN it y
      ON x.user_id = y.user_id AND x.bin_start = y.bin_start AND x.item < y.item
      GROUP BY x.user_id, x.item, y.item),
u AS (SELECT * FROM s UNION ALL SELECT * FROM p)
SELECT u.user_id, u.items, u.n::BIGINT AS n, u.n / nb.N AS support
FROM u JOIN nb USING (user_id) WHERE u.n * 1000 >= nb.N
"""

PAIR_RULES_SQL = """
WITH f AS (""" + FREQUENT_ITEMSETS_SQL + """),
nb AS (SELECT user_id, COUNT(*) AS N FROM (""" + TIME_BASKETS_SQL + """) GROUP BY user_id),
s AS (SELECT user_id, items[1] AS item, n FROM f WHERE len(items) = 1),
p AS (SELECT user_id, items[1] AS a, items[2] AS b, n FROM f WHERE len(items) = 2),
r AS (SELECT user_id, a AS antecedent, b AS consequent, n FROM p
      UNION ALL SELECT user_id, b, a, n FROM p)
SELECT r.user_id, r.antecedent, r.consequent, r.n / nb.N AS support, r.n / sa.n AS confidence,
       r.n / sa.n * nb.N / sb.n AS lift
FROM r JOIN nb USING (user_id)
JOIN s sa ON sa.user_id = r.user_id AND sa.item = r.antecedent
JOIN s sb ON sb.user_id = r.user_id AND sb.item = r.consequent
WHERE r.n * nb.N >= sa.n * sb.n
"""

SELECT_RULES_SQL = """
WITH r AS (""" + PAIR_RULES_SQL + """)
SELECT * FROM (
  SELECT user_id,
         ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY confidence DESC, lift DESC, antecedent, consequent)::INTEGER
           AS rank,
         antecedent AS antecedents, consequent AS consequents, confidence, lift
  FROM r WHERE confidence > 0.2)
WHERE rank <= 10
"""

TOP_RULES_SQL = """
SELECT user_id, rank, antecedents, consequents, confidence FROM (""" + SELECT_RULES_SQL + """) WHERE rank <= 5
"""


def multi_product_rules_job(spark: SparkSession, root: str) -> DataFrame:
    """Products bought along with a combination of two or more others, which one-to-one rules can't show."""
    t = Tables(spark, root)
    return BU.multi_product_rules(_stored_baskets(t.sales_transactions, t.tenants))
