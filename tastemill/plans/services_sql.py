"""DuckDB reference queries for the `services` plans."""

# CTEs for cleaned purchases, basket-service membership and monthly baskets.
WITH_BASKETS = r"""
WITH RECURSIVE purchases AS (
    SELECT user_id, service_id || '_' || category_id AS service, created_at,
           left(create_date, 7) AS month, user_id || '_' || left(create_date, 7) AS basket_id
    FROM (SELECT *, try_strptime(create_date, '%Y-%m-%d %H:%M:%S') AS created_at
          FROM service_purchases)
    WHERE user_id IS NOT NULL AND service_id IS NOT NULL AND category_id IS NOT NULL
      AND strftime(created_at, '%Y-%m-%d %H:%M:%S') = create_date AND year(created_at) > 0
), members AS (
    SELECT basket_id, user_id, month, service, count(*) AS purchases FROM purchases GROUP BY ALL
), baskets AS (
    SELECT basket_id, user_id, month, list(service ORDER BY service) AS items,
           sum(purchases)::BIGINT AS purchases
    FROM members GROUP BY ALL
)"""

# Frequent itemsets, rules and recommendations from `learned`. Each recursion adds one service.
_RULE_MINING_CTES = """
, total AS (
    SELECT count(DISTINCT basket_id) AS n FROM learned
), holders(items, basket_id) AS (
    SELECT DISTINCT []::VARCHAR[], basket_id FROM learned
    UNION ALL
    SELECT list_append(items, service), basket_id
    FROM holders JOIN learned USING (basket_id)
    WHERE len(items) = 0 OR service > items[-1]
    QUALIFY count(*) OVER (PARTITION BY items, service) * 100 >= (SELECT n FROM total)
), sets AS (
    SELECT items, count(*) AS baskets, count(*) / (SELECT n FROM total) AS support
    FROM holders WHERE len(items) > 0 GROUP BY items
), rules AS (
    SELECT a.items AS antecedent, c.items AS consequent, s.support,
           a.support AS antecedent_support, c.support AS consequent_support,
           s.baskets / a.baskets AS confidence, s.baskets / a.baskets / c.support AS lift
    FROM sets s
    JOIN sets a ON list_has_all(s.items, a.items)
    JOIN sets c ON list_sort(a.items || c.items) = s.items
), lists AS (
    SELECT seed, recommended, round(max(lift), 9) AS lift,
           (row_number() OVER (PARTITION BY seed
                               ORDER BY round(max(lift), 9) DESC, recommended))::INT AS rank
    FROM rules, unnest(antecedent) a(seed), unnest(consequent) c(recommended)
    GROUP BY seed, recommended QUALIFY rank <= 4
)"""

WITH_RULES = f"{WITH_BASKETS}, learned AS (FROM members){_RULE_MINING_CTES}"

# Pairwise association rules. Requires a `held` CTE of distinct (basket_id, item) rows.
SELECT_PAIR_RULES = """
, singles AS (SELECT item, count(*) AS n FROM held GROUP BY item
), pairs AS (
    SELECT a.item AS antecedent, c.item AS consequent, count(*) AS baskets,
           (SELECT count(DISTINCT basket_id) FROM held) AS total
    FROM held a JOIN held c ON a.basket_id = c.basket_id AND a.item <> c.item GROUP BY 1, 2
)
SELECT antecedent, consequent, baskets, baskets / total AS support, baskets / a.n AS confidence,
       baskets / a.n / (c.n / total) AS lift
FROM pairs JOIN singles a ON a.item = antecedent JOIN singles c ON c.item = consequent
WHERE baskets * 100 >= total
"""

MONTHLY_BASKETS = f"""{WITH_BASKETS}
SELECT basket_id, user_id, month, array_to_string(items, ',') AS services,
       len(items)::INT AS service_count, purchases
FROM baskets
"""

RECENT_SERVICE_BUYERS = f"""{WITH_BASKETS}
SELECT service, row_number() OVER (PARTITION BY service ORDER BY created_at DESC, user_id) AS rank,
       user_id, created_at
FROM purchases
"""

BASKET_SERVICE_MATRIX = f"""{WITH_BASKETS}
SELECT basket_id, string_agg(coalesce(purchases, 0), ',' ORDER BY service) AS counts,
       string_agg((purchases IS NOT NULL)::INT, '' ORDER BY service) AS flags
FROM (SELECT basket_id FROM baskets) CROSS JOIN (SELECT DISTINCT service FROM members)
LEFT JOIN members USING (basket_id, service)
GROUP BY basket_id
"""

FREQUENT_SERVICE_SETS = f"""{WITH_RULES}
SELECT array_to_string(items, ',') AS services, len(items)::INT AS set_size, baskets, support
FROM sets
"""

SERVICE_ASSOCIATION_RULES = f"""{WITH_RULES}
SELECT array_to_string(antecedent, ',') AS antecedent,
       array_to_string(consequent, ',') AS consequent,
       antecedent_support, consequent_support, support, confidence, lift,
       round(support - antecedent_support * consequent_support, 12) AS leverage,
       if(confidence = 1, 'inf'::DOUBLE, (1 - consequent_support) / (1 - confidence)) AS conviction
FROM rules
"""

SERVICE_RULE_RECOMMENDATIONS = (
    f"{WITH_RULES} SELECT seed, rank, recommended, lift FROM lists"
)

SERVICE_RECOMMENDATIONS_BY_CONFIDENCE = f"""{WITH_RULES}
, best AS (
    SELECT seed, recommended, round(max(confidence), 9) AS confidence
    FROM rules, unnest(antecedent) a(seed), unnest(consequent) c(recommended) GROUP BY ALL
)
SELECT seed,
       (row_number() OVER (PARTITION BY seed ORDER BY confidence DESC, recommended))::INT AS rank,
       recommended, confidence
FROM best QUALIFY rank <= 4
"""

NEXT_SERVICE_FOR_CUSTOMERS = f"""{WITH_RULES}
SELECT user_id, rank, seed AS last_service, recommended, lift
FROM (SELECT user_id, first(service ORDER BY created_at DESC, service) AS seed
      FROM purchases GROUP BY user_id)
JOIN lists USING (seed)
"""

BASKET_COMPLETION = f"""{WITH_RULES}
, offers AS (
    SELECT basket_id, recommended, round(max(confidence), 9) AS confidence
    FROM (SELECT antecedent, unnest(consequent) AS recommended, confidence FROM rules)
    JOIN holders ON holders.items = antecedent
    JOIN baskets USING (basket_id)
    WHERE NOT list_contains(baskets.items, recommended) GROUP BY ALL
)
SELECT basket_id,
       (row_number() OVER (PARTITION BY basket_id
                           ORDER BY confidence DESC, recommended))::INT AS rank,
       recommended, confidence
FROM offers QUALIFY rank <= 4
"""

RULE_MONTHLY_TREND = f"""{WITH_RULES}
, counts AS (
    SELECT antecedent, consequent, month, count(*) AS n,
           count(*) FILTER (list_has_all(items, antecedent || consequent)) AS baskets,
           nullif(count(*) FILTER (list_has_all(items, antecedent)), 0) AS a,
           nullif(count(*) FILTER (list_has_all(items, consequent)), 0) AS c
    FROM rules, baskets GROUP BY ALL
)
SELECT array_to_string(antecedent, ',') AS antecedent,
       array_to_string(consequent, ',') AS consequent,
       month, baskets, baskets / n AS support, baskets / a AS confidence,
       baskets / a / (c / n) AS lift
FROM counts
"""

RULE_BACKTEST = f"""{WITH_BASKETS}, learned AS (FROM members WHERE month < '2024'){_RULE_MINING_CTES}
, trials AS (
    SELECT service AS seed,
           EXISTS (FROM lists WHERE seed = service AND list_contains(items, recommended)) AS hit
    FROM members JOIN baskets USING (basket_id)
    WHERE baskets.month >= '2024' AND len(items) > 1
)
SELECT seed, count(*) AS trials, count(*) FILTER (hit) AS hits, avg(hit::INT) AS hit_rate
FROM trials GROUP BY seed
"""

INVOICE_PAIR_RULES = f"""
WITH held AS (
    SELECT DISTINCT invoice AS basket_id, stock_code AS item FROM retail_lines
    WHERE sheet = 'Year 2009-2010' AND stock_code IS NOT NULL AND quantity > 0
      AND NOT starts_with(invoice, 'C')
){SELECT_PAIR_RULES}"""

STORED_RULE_RECOMMENDATIONS = f"""{WITH_RULES}
SELECT seed, list_length, rank, recommended, lift
FROM lists JOIN (SELECT service AS seed, 1 AS list_length FROM members UNION SELECT '2_0', 4)
USING (seed) WHERE rank <= list_length
"""

_SELECT_RULES = """
SELECT array_to_string(antecedent, ',') AS antecedent,
       array_to_string(consequent, ',') AS consequent, support, lift
FROM rules"""

_INITIAL_LOAD = (
    "SELECT DISTINCT basket_id, service FROM purchases WHERE created_at < '2024-01-16'"
)

REFRESH_SERVICE_RULES = f"""
SELECT antecedent, consequent,
       CASE WHEN was.lift IS NULL THEN 'new' WHEN is_now.lift IS NULL THEN 'dropped' ELSE 'kept' END
           AS change,
       is_now.support, is_now.lift, was.support AS old_support, was.lift AS old_lift
FROM ({WITH_RULES}{_SELECT_RULES}) is_now
FULL JOIN ({WITH_BASKETS}, learned AS ({_INITIAL_LOAD}){_RULE_MINING_CTES}{_SELECT_RULES}) was
USING (antecedent, consequent)
"""

SERVICE_SEQUENCE_RULES = f"""{WITH_BASKETS}
, total AS (
    SELECT count(DISTINCT user_id) AS n FROM members
), followers(services, user_id, since) AS (
    SELECT DISTINCT []::VARCHAR[], user_id, '' FROM members
    UNION ALL
    SELECT list_append(services, service), user_id, min(month)
    FROM followers JOIN members USING (user_id) WHERE month > since
    GROUP BY services, service, user_id
    QUALIFY count(*) OVER (PARTITION BY services, service) * 100
            >= (SELECT greatest(n, 200) FROM total)
), lists AS (
    SELECT services, count(*) AS customers FROM followers GROUP BY services
)
SELECT array_to_string(e.services, ',') AS earlier, l.services[-1] AS next_service, l.customers,
       l.customers / (SELECT n FROM total) AS support, l.customers / e.customers AS confidence
FROM lists l JOIN lists e ON e.services = array_pop_back(l.services) WHERE len(l.services) > 1
"""
