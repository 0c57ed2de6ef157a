"""DuckDB reference queries for ``tallyfit.plans.baskets``."""

from tallyfit.plans.text_sql import WHITESPACE_CLASS

LINES_CTE = f"""lines AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no, row_number() OVER (PARTITION BY line_id) AS delivery,
        (len(string_split(line, chr(9))) - 1)::INT AS n_tabs,
        CASE WHEN line IS NULL OR NOT regexp_matches(line, '[^{WHITESPACE_CLASS}]') THEN 'blank'
            WHEN n_tabs = 1 THEN 'ok' ELSE 'malformed' END AS status
    FROM basket_lines
), baskets AS (
    SELECT *, split_part(line, chr(9), 1) AS txn_id, string_split(regexp_replace(
        split_part(line, chr(9), 2), '^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$', '', 'g'), ' ') AS items
    FROM lines WHERE status = 'ok'
), positions AS (
    SELECT row_no, line_id, delivery, shop, logged_at,
        unnest(items) AS item, generate_subscripts(items, 1) AS pos
    FROM baskets
), pairs AS (
    SELECT a.line_id, a.delivery, a.shop, a.logged_at,
        least(a.item, b.item) AS item_a, greatest(a.item, b.item) AS item_b
    FROM positions a JOIN positions b ON a.row_no = b.row_no AND a.pos < b.pos
)"""

_ITEM_SETS_CTE = f"""{LINES_CTE}, held AS MATERIALIZED (
    SELECT DISTINCT line_id, item FROM positions WHERE item <> ''
), total AS (SELECT count(DISTINCT line_id) AS n FROM baskets)"""

VALID_COUNT_LINES_CTE = r"""intact AS (
    SELECT * FROM (
        SELECT folder, split_part(line, chr(9), 2)::BIGINT AS n,
            try(json_extract_string(split_part(line, chr(9), 1), '$')) AS count_key
        FROM count_lines WHERE regexp_full_match(line, '"[^\x00-\x1f]*"\t[0-9]{1,15}')
    ) WHERE count_key IS NOT NULL
)"""

TRANSACTIONS = f"""
WITH {LINES_CTE} SELECT line_id, txn_id, items, len(items)::INT AS n_items FROM baskets
"""

REJECTED_LINES = f"""
WITH {LINES_CTE}
SELECT line_id, shop, line, n_tabs, if(n_tabs = 0, 'no_tab', 'many_tabs') AS reason
FROM lines WHERE status = 'malformed'
"""

INGEST_AUDIT = f"""
WITH {LINES_CTE}
SELECT shop, status, count(*) AS n_rows, count(*) FILTER (delivery > 1) AS n_resent
FROM lines GROUP BY 1, 2
"""

PAIRS_PER_LINE = f"""
WITH {LINES_CTE}
SELECT line_id, item_a, item_b, count(*) AS n FROM pairs WHERE delivery = 1 GROUP BY 1, 2, 3
"""

PAIR_COUNTS = (
    f"WITH {LINES_CTE} SELECT item_a, item_b, count(*) AS n FROM pairs GROUP BY 1, 2"
)

TOP_PAIR = f"{PAIR_COUNTS} ORDER BY n DESC, item_a DESC, item_b DESC LIMIT 1"

ORDER_TOP_PAIRS = """
WITH parts AS MATERIALIZED (
    SELECT l_orderkey, l_partkey::VARCHAR AS item, row_number() OVER () AS row_no
    FROM lineitem WHERE l_partkey IS NOT NULL
), counts AS (
    SELECT least(a.item, b.item) AS item_a, greatest(a.item, b.item) AS item_b, count(*) AS n
    FROM parts a JOIN parts b ON a.l_orderkey = b.l_orderkey AND a.row_no < b.row_no GROUP BY 1, 2
)
SELECT (row_number() OVER (ORDER BY n DESC, item_a DESC, item_b DESC))::INT AS place, *
FROM counts QUALIFY place <= 20
"""

TOP_PAIRS_BY_SHOP = f"""
WITH {LINES_CTE}, counts AS (SELECT shop, item_a, item_b, count(*) AS n FROM pairs GROUP BY 1, 2, 3)
SELECT shop,
    (row_number() OVER (PARTITION BY shop ORDER BY n DESC, item_a DESC, item_b DESC))::INT AS place,
    item_a, item_b, n, n / sum(n) OVER (PARTITION BY shop) AS share
FROM counts QUALIFY place <= 3
"""

PAIR_RULES = f"""
WITH {_ITEM_SETS_CTE}, sized AS (SELECT *, count(*) OVER (PARTITION BY item) AS n_item FROM held)
SELECT a.item AS given_item, b.item AS then_item, count(*) AS n_both,
    a.n_item AS n_given, b.n_item AS n_then, count(*) / (FROM total) AS support,
    count(*) / a.n_item AS confidence, count(*) / a.n_item / (b.n_item / (FROM total)) AS lift
FROM sized a JOIN sized b ON a.line_id = b.line_id AND a.item <> b.item
GROUP BY a.item, b.item, a.n_item, b.n_item HAVING count(*) >= 5
"""

ITEM_PARTNERS = f"""
WITH {LINES_CTE}, counts AS (
    SELECT a.item, b.item AS partner, count(*) AS n
    FROM positions a JOIN positions b ON a.row_no = b.row_no AND a.item <> b.item
    WHERE a.item <> '' AND b.item <> '' GROUP BY 1, 2
)
SELECT item, (row_number() OVER (PARTITION BY item ORDER BY n DESC, partner DESC))::INT AS place,
    partner, n
FROM counts QUALIFY place <= 3
"""

PARTNER_BACKTEST = f"""
WITH {LINES_CTE}, held AS MATERIALIZED (
    SELECT DISTINCT line_id, item,
        logged_at::DATE > (SELECT max(logged_at::DATE) FROM baskets) - 7 AS is_test
    FROM positions WHERE item <> '' AND logged_at IS NOT NULL
), shared AS (
    SELECT a.item, b.item AS partner,
        count(*) FILTER (NOT a.is_test) AS n_in, count(*) FILTER (a.is_test) AS n_out
    FROM held a JOIN held b ON a.line_id = b.line_id AND a.item <> b.item GROUP BY 1, 2
), sizes AS (
    SELECT item, count(*) FILTER (NOT is_test) AS n_train, count(*) FILTER (is_test) AS n_test
    FROM held GROUP BY 1
)
SELECT item, partner, n_train, n_test,
    n_in / n_train AS rate_in, n_out / nullif(n_test, 0) AS rate_out
FROM shared JOIN sizes USING (item) WHERE n_in > 0
QUALIFY row_number() OVER (PARTITION BY item ORDER BY n_in DESC, partner DESC) = 1
"""

BASKET_SIZE_PROFILE = f"""
WITH {LINES_CTE}, sizes AS (
    SELECT len(items)::INT AS n_items, count(*) AS n_lines,
        sum(len(items) * (len(items) - 1) // 2)::BIGINT AS n_pairs
    FROM baskets GROUP BY 1
)
SELECT *, sum(n_pairs) OVER (ORDER BY n_items DESC) / nullif(sum(n_pairs) OVER (), 0) AS tail_share
FROM sizes
"""

FREQUENT_ITEMSETS = f"""
WITH RECURSIVE {_ITEM_SETS_CTE}, singles AS MATERIALIZED (
    SELECT * FROM held
    QUALIFY count(*) OVER (PARTITION BY item) >= greatest(5, (FROM total) / 200)
), sightings AS (
    SELECT line_id, item AS itemset, item AS last_item, 1 AS n_items FROM singles
    UNION ALL
    SELECT line_id, itemset || ' ' || item, item, n_items + 1
    FROM sightings JOIN singles USING (line_id) WHERE item > last_item
    QUALIFY count(*) OVER (PARTITION BY itemset, item) >= greatest(5, (FROM total) / 200)
)
SELECT itemset, n_items, count(*) AS n, count(*) / (FROM total) AS support
FROM sightings GROUP BY 1, 2
"""

MERGED_COUNTS = f"""
WITH {VALID_COUNT_LINES_CTE}
SELECT folder, count_key, sum(n)::BIGINT AS n, count(*) AS n_lines FROM intact GROUP BY 1, 2
"""

# The counts that write_counts_tsv exports; the exact line formatting is unspecified.
ITEM_COUNTS = f"WITH {LINES_CTE} SELECT item, count(*) AS n FROM positions GROUP BY 1"

# The exact counts that approx_distinct_pairs estimates.
EXACT_DISTINCT_PAIRS = f"""
WITH {LINES_CTE}
SELECT shop, count(item_a) AS n_pairs, count(DISTINCT item) AS n_items,
    count(DISTINCT (item_a, item_b)) FILTER (item_a IS NOT NULL) AS n_distinct_pairs
FROM (FROM positions UNION ALL BY NAME FROM pairs) GROUP BY 1
"""
