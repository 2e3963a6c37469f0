"""DuckDB SQL stating what several jobs return, over the landed tables
registered as views under their own names.  The tests run each statement
next to its Spark job and compare the results; the statements are written
independently of the Spark code (plain joins and windows, the fan-out join
written as the literal join) so the two check each other.
"""

from __future__ import annotations

# Common table expressions shared by the statements below.
_CURRENT = """
current_assets AS (
  SELECT * FROM asset_records
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
)"""

_SALE_TIME = (r"CASE WHEN regexp_full_match({c}, '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,6}})?') "
              r"THEN try_cast({c} AS TIMESTAMP) END")

_NUMBER = (r"CASE WHEN regexp_full_match(trim({c}), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') "
           r"AND isfinite(try_cast(trim({c}) AS DOUBLE)) THEN try_cast(trim({c}) AS DOUBLE) END")

_SALES = f"""
sales AS (
  SELECT id, asset_contract.name AS NFT, token_id, num_sales,
         owner."user".username AS username, owner.address AS owner_address,
         {_SALE_TIME.format(c='last_sale.event_timestamp')} AS txn_date,
         ({_NUMBER.format(c='last_sale.total_price')}) / 1e18 AS payment_amt,
         last_sale.payment_token.symbol AS payment_type
  FROM current_assets
)"""

_ANSWERS = r"""
answers AS (
  SELECT ts, rate AS USD_Rate FROM (
    SELECT ts, requested_at, request_id,
           regexp_extract(body, '"USD"\s*:\s*(-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?)\s*[,}]', 1) AS rate
    FROM price_requests
    WHERE json_valid(body)
      AND json_type(json_extract(body, '$.ETH.USD')) IN ('DOUBLE', 'UBIGINT', 'BIGINT'))
  WHERE rate <> ''
  QUALIFY row_number() OVER (PARTITION BY ts ORDER BY requested_at DESC, request_id DESC) = 1
)"""

_KEYS = """
price_keys AS (
  SELECT id, NFT, txn_date, CAST(floor(epoch(txn_date)) AS BIGINT) AS unix FROM sales
),
rates AS (
  SELECT k.id, k.NFT, k.txn_date, a.USD_Rate
  FROM price_keys k LEFT JOIN answers a ON k.unix = a.ts
)"""

_STRUCTURED = """
structured AS (
  SELECT s.NFT, s.token_id, s.num_sales, s.username, s.owner_address, s.txn_date,
         s.payment_amt, s.payment_type, r.USD_Rate
  FROM sales s LEFT JOIN rates r ON s.txn_date = r.txn_date
)"""

_OWNER_KEYS = """
owner_keys AS (
  SELECT owner_address, NFT FROM sales
  QUALIFY row_number() OVER (PARTITION BY owner_address
                             ORDER BY txn_date DESC NULLS LAST, NFT DESC NULLS LAST) = 1
)"""

_NATIVE = r"""
native AS (
  SELECT lower(address) AS k, result AS ETH_Balance FROM balance_requests
  WHERE action = 'balance' AND status = '1' AND regexp_full_match(result, '[0-9]+')
  QUALIFY row_number() OVER (PARTITION BY lower(address)
                             ORDER BY requested_at DESC, request_id DESC) = 1
)"""

_EVENTS = f"""
sale_rows AS (
  SELECT id, asset_contract.name AS NFT, token_id,
         {_SALE_TIME.format(c='last_sale.event_timestamp')} AS txn_date,
         lower(last_sale."transaction".from_account.address) AS seller,
         lower(last_sale."transaction".to_account.address) AS buyer,
         last_sale.payment_token.symbol AS payment_type,
         ({_NUMBER.format(c='last_sale.total_price')})
           / pow(10.0, last_sale.payment_token.decimals) AS amount,
         fetched_at
  FROM asset_records
),
events0 AS (
  SELECT * FROM sale_rows WHERE txn_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, txn_date ORDER BY fetched_at DESC) = 1
),
events AS (
  SELECT e.id, e.NFT, e.token_id, e.txn_date, e.seller, e.buyer, e.payment_type, e.amount,
         CASE WHEN e.payment_type IN ('ETH', 'WETH')
              THEN e.amount * try_cast(a.USD_Rate AS DOUBLE) END AS usd_value
  FROM events0 e LEFT JOIN answers a ON CAST(floor(epoch(e.txn_date)) AS BIGINT) = a.ts
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


SALES_FLATTEN_SQL = _with(_CURRENT, _SALES) + "\nSELECT * FROM sales"

ASSET_LISTING_SQL = _with(_CURRENT) + """
SELECT id, token_id, num_sales, name, owner.address AS owner_address,
       owner."user".username AS username, last_sale.event_timestamp AS txn_date,
       last_sale.total_price AS payment_price, last_sale.payment_token.symbol AS payment_type
FROM current_assets"""

PRICE_KEYS_SQL = _with(_CURRENT, _SALES, _ANSWERS, _KEYS) + "\nSELECT * FROM price_keys"

USD_RATE_LOOKUP_SQL = _with(_CURRENT, _SALES, _ANSWERS, _KEYS) + "\nSELECT * FROM rates"

STRUCTURED_SALES_SQL = (_with(_CURRENT, _SALES, _ANSWERS, _KEYS, _STRUCTURED)
                        + "\nSELECT * FROM structured")

PUBLISHED_SALES_SQL = _with(_CURRENT, _SALES, _ANSWERS, _KEYS, _STRUCTURED) + """
SELECT *, payment_amt * try_cast(USD_Rate AS DOUBLE) AS USD_Value FROM structured"""

RATE_JOIN_OUTER_SQL = _with(_CURRENT, _SALES, _ANSWERS, _KEYS) + """
SELECT s.NFT, s.token_id, s.num_sales, s.username, s.owner_address, s.txn_date,
       s.payment_amt, s.payment_type, r.USD_Rate
FROM sales s FULL OUTER JOIN rates r ON s.txn_date = r.txn_date"""

SALES_USD_DEDUPE_RATES_SQL = _with(_CURRENT, _SALES, _ANSWERS) + """
SELECT s.*, a.USD_Rate, s.payment_amt * try_cast(a.USD_Rate AS DOUBLE) AS USD_Value
FROM sales s LEFT JOIN answers a ON CAST(floor(epoch(s.txn_date)) AS BIGINT) = a.ts"""

OWNER_KEYS_SQL = _with(_CURRENT, _SALES, _OWNER_KEYS) + """
SELECT owner_address, NFT FROM owner_keys"""

OWNER_COLLECTION_PAIRS_SQL = (_with(_CURRENT, _SALES)
                              + "\nSELECT DISTINCT NFT, owner_address FROM sales")

TOP_ASSETS_PER_COLLECTION_SQL = _with(_CURRENT, _SALES) + """
SELECT NFT, CAST(rank AS INTEGER) AS rank, id, token_id, payment_amt FROM (
  SELECT *, row_number() OVER (PARTITION BY NFT
    ORDER BY payment_amt DESC NULLS LAST, token_id ASC, id ASC) AS rank
  FROM sales) WHERE rank <= 50"""

NULL_FILTER_SQL = _with(_CURRENT, _SALES) + "\nSELECT * FROM sales WHERE txn_date IS NULL"

ROW_COUNT_SQL = "SELECT count(*) AS n FROM asset_records"

NATIVE_BALANCE_LOOKUP_SQL = _with(_CURRENT, _SALES, _OWNER_KEYS, _NATIVE) + """
SELECT o.owner_address, o.NFT, n.ETH_Balance
FROM owner_keys o LEFT JOIN native n ON lower(o.owner_address) = n.k
WHERE o.owner_address IS NOT NULL"""

OWNER_BALANCE_DEDUP_SQL = _with(_CURRENT, _SALES, _NATIVE) + """
SELECT o.owner_address, o.txn_date, n.ETH_Balance
FROM (SELECT owner_address, max(txn_date) AS txn_date FROM sales
      WHERE owner_address IS NOT NULL GROUP BY owner_address) o
LEFT JOIN native n ON lower(o.owner_address) = n.k"""

SALE_EVENTS_SQL = _with(_ANSWERS, _EVENTS) + "\nSELECT * FROM events"

DAILY_ACTIVE_WALLETS_SQL = _with(_ANSWERS, _EVENTS) + """
SELECT c.day, c.sales, c.buyers, c.sellers, coalesce(w.wallets, 0) AS wallets
FROM (SELECT CAST(txn_date AS DATE) AS day, count(*) AS sales,
             count(DISTINCT buyer) AS buyers, count(DISTINCT seller) AS sellers
      FROM events GROUP BY 1) c
LEFT JOIN (SELECT day, count(DISTINCT w) AS wallets FROM (
             SELECT CAST(txn_date AS DATE) AS day, buyer AS w FROM events
             UNION ALL SELECT CAST(txn_date AS DATE), seller FROM events) GROUP BY day) w
USING (day)"""

COLLECTION_DAILY_STATS_SQL = _with(_ANSWERS, _EVENTS) + """
SELECT NFT, CAST(txn_date AS DATE) AS day, count(*) AS sales,
       sum(amount) FILTER (WHERE payment_type IN ('ETH', 'WETH')) AS eth_volume,
       min(amount) FILTER (WHERE payment_type IN ('ETH', 'WETH')) AS floor_eth,
       max(amount) FILTER (WHERE payment_type IN ('ETH', 'WETH')) AS max_eth,
       sum(usd_value) AS usd_volume, count(DISTINCT buyer) AS buyers
FROM events GROUP BY NFT, CAST(txn_date AS DATE)"""

PAYMENT_TOKEN_MIX_SQL = _with(_ANSWERS, _EVENTS) + """
SELECT NFT, payment_type, count(*) AS sales,
       count(*) / sum(count(*)) OVER (PARTITION BY NFT) AS share
FROM events GROUP BY NFT, payment_type"""

RESALE_RETURNS_SQL = _with(_ANSWERS, _EVENTS) + """
SELECT id, NFT, prev_txn_date, txn_date, prev_amount, amount, amount / prev_amount AS ratio,
       (epoch_us(txn_date) - epoch_us(prev_txn_date)) / 86400e6 AS held_days
FROM (SELECT *, lag(txn_date) OVER w AS prev_txn_date, lag(amount) OVER w AS prev_amount,
             lag(payment_type) OVER w AS prev_type
      FROM events WINDOW w AS (PARTITION BY id ORDER BY txn_date))
WHERE prev_txn_date IS NOT NULL AND payment_type IN ('ETH', 'WETH')
  AND prev_type IN ('ETH', 'WETH') AND prev_amount > 0"""

HOURLY_RATE_SERIES_CLEAN_SQL = """
SELECT h.quote_time, h.open, h.high, h.low, h.close, h.volume_from, h.received_at, v.versions
FROM (SELECT * FROM eth_usd_hourly WHERE close IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY quote_time ORDER BY received_at DESC) = 1) h
JOIN (SELECT quote_time, count(DISTINCT received_at) AS versions FROM eth_usd_hourly
      GROUP BY quote_time) v USING (quote_time)"""

LOOKUP_STATUS_REPORT_SQL = r"""
SELECT source, outcome, count(*) AS attempts, count(DISTINCT k) AS keys FROM (
  SELECT 'price' AS source,
         CASE WHEN json_valid(body)
                   AND json_type(json_extract(body, '$.ETH.USD')) IN ('DOUBLE','UBIGINT','BIGINT')
                   AND regexp_extract(body, '"USD"\s*:\s*(-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?)\s*[,}]', 1) <> ''
              THEN 'ok'
              WHEN json_valid(body) AND json_type(json_extract(body, '$.ETH')) = 'OBJECT'
                   AND json_extract(body, '$.ETH') = '{}'::JSON THEN 'throttled'
              ELSE 'error' END AS outcome,
         CAST(ts AS VARCHAR) AS k
  FROM price_requests
  UNION ALL
  SELECT 'balance',
         CASE WHEN status = '1' AND regexp_full_match(coalesce(result, ''), '[0-9]+') THEN 'ok'
              WHEN result = 'Max rate limit reached' THEN 'throttled' ELSE 'error' END,
         concat_ws('|', lower(address), action, coalesce(lower(contract_address), '<null>'))
  FROM balance_requests)
GROUP BY source, outcome"""

FETCH_COVERAGE_SQL = """
SELECT r.collection_key, r.enabled, count(a.id) AS records, count(DISTINCT a.id) AS current_assets,
       max(a.fetched_at) AS last_fetched_at,
       count(a.id) FILTER (WHERE lower(a.asset_contract.address) IS DISTINCT FROM lower(r.contract_address)
                              OR a.asset_contract.name IS DISTINCT FROM r.contract_name)
         AS contract_mismatch
FROM collection_registry r LEFT JOIN asset_records a ON a.collection_key = r.collection_key
GROUP BY r.collection_key, r.enabled"""

TOP_HOLDERS_SQL = _with(_CURRENT) + """
SELECT CAST(rank AS INTEGER) AS rank, wallet, assets, share FROM (
  SELECT wallet, count(*) AS assets, count(*) / sum(count(*)) OVER () AS share,
         row_number() OVER (ORDER BY count(*) DESC, wallet) AS rank
  FROM (SELECT lower(owner.address) AS wallet FROM current_assets
        WHERE owner.address IS NOT NULL) GROUP BY wallet) WHERE rank <= 100"""


_TOKENS = r"""
tokens AS (
  SELECT lower(b.address) AS k, t.token_key, b.result AS value
  FROM balance_requests b JOIN token_registry t
    ON lower(b.contract_address) = lower(t.contract_address)
  WHERE b.action = 'tokenbalance' AND b.status = '1' AND regexp_full_match(b.result, '[0-9]+')
  QUALIFY row_number() OVER (PARTITION BY lower(b.address), t.token_key
                             ORDER BY b.requested_at DESC, b.request_id DESC) = 1
)"""


def _fmt(expr: str, decimals: int) -> str:
    """Base-unit text -> nearest 32-bit float -> / 10^decimals -> '1,234.50'."""
    return (f"CASE WHEN regexp_full_match({expr}, '[0-9]+') THEN "
            f"format('{{:,.2f}}', CAST(CAST({expr} AS FLOAT) AS DOUBLE) / 1e{decimals}) END")


TOKEN_BALANCE_LOOKUP_SQL = _with(_CURRENT, _SALES, _OWNER_KEYS, _TOKENS) + """
SELECT o.owner_address, o.NFT,
       coalesce((SELECT map_from_entries(list(struct_pack(k := t.token_key, v := t.value)))
                 FROM tokens t WHERE t.k = lower(o.owner_address)),
                MAP {}::MAP(VARCHAR, VARCHAR)) AS Token_Balance
FROM owner_keys o WHERE o.owner_address IS NOT NULL"""

NATIVE_BALANCE_TABLE_SQL = _with(_CURRENT, _SALES, _OWNER_KEYS, _NATIVE) + f"""
SELECT o.owner_address, {_fmt('n.ETH_Balance', 18)} AS ETH
FROM owner_keys o LEFT JOIN native n ON lower(o.owner_address) = n.k
WHERE o.owner_address IS NOT NULL"""

_TOKEN_WIDE = """
wide AS (
  SELECT k, max(value) FILTER (WHERE token_key = 'Wrapped_eth') AS weth,
         max(value) FILTER (WHERE token_key = 'Usdc') AS usdc,
         max(value) FILTER (WHERE token_key = 'Tether') AS tether,
         max(value) FILTER (WHERE token_key = 'Dai') AS dai
  FROM tokens GROUP BY k
)"""

TOKEN_BALANCE_TABLE_SQL = _with(_CURRENT, _SALES, _OWNER_KEYS, _TOKENS, _TOKEN_WIDE) + f"""
SELECT o.owner_address, {_fmt('w.weth', 18)} AS WETH, {_fmt('w.usdc', 6)} AS USDC,
       {_fmt('w.tether', 6)} AS Tether
FROM owner_keys o LEFT JOIN wide w ON lower(o.owner_address) = w.k
WHERE o.owner_address IS NOT NULL"""

PUBLISHED_BALANCES_SQL = _with(_CURRENT, _SALES, _OWNER_KEYS, _NATIVE, _TOKENS, _TOKEN_WIDE) + f"""
SELECT o.owner_address, {_fmt('n.ETH_Balance', 18)} AS ETH, {_fmt('w.weth', 18)} AS WETH,
       {_fmt('w.usdc', 6)} AS USDC, {_fmt('w.tether', 6)} AS Tether
FROM owner_keys o LEFT JOIN native n ON lower(o.owner_address) = n.k
LEFT JOIN wide w ON lower(o.owner_address) = w.k
WHERE o.owner_address IS NOT NULL"""

COLLECTION_WALLETS_SQL = _with(_CURRENT, _SALES, _NATIVE, _TOKENS, _TOKEN_WIDE) + f"""
SELECT p.NFT, p.owner_address, {_fmt('n.ETH_Balance', 18)} AS ETH,
       {_fmt('w.weth', 18)} AS Wrapped_ETH, {_fmt('w.dai', 18)} AS DAI,
       {_fmt('w.usdc', 6)} AS USDC, {_fmt('w.tether', 6)} AS Tether
FROM (SELECT DISTINCT NFT, owner_address FROM sales WHERE owner_address IS NOT NULL) p
LEFT JOIN native n ON lower(p.owner_address) = n.k
LEFT JOIN wide w ON lower(p.owner_address) = w.k"""

SALES_USD_TOKEN_AWARE_SQL = _with(_CURRENT, _ANSWERS) + f"""
SELECT id, NFT, token_id, txn_date, payment_type, payment_amt, USD_Rate,
       CASE WHEN payment_type IN ('ETH', 'WETH')
            THEN payment_amt * try_cast(USD_Rate AS DOUBLE) END AS USD_Value
FROM (SELECT c.id, c.asset_contract.name AS NFT, c.token_id,
             {_SALE_TIME.format(c='c.last_sale.event_timestamp')} AS txn_date,
             c.last_sale.payment_token.symbol AS payment_type,
             ({_NUMBER.format(c='c.last_sale.total_price')})
               / pow(10.0, c.last_sale.payment_token.decimals) AS payment_amt
      FROM current_assets c) s
LEFT JOIN answers a ON CAST(floor(epoch(s.txn_date)) AS BIGINT) = a.ts"""

USD_VALUATION_FORMATTED_SQL = _with(_CURRENT, _SALES, _ANSWERS, _KEYS, _STRUCTURED) + """
SELECT NFT, token_id, num_sales, username, owner_address, txn_date, payment_amt, payment_type,
       USD_Rate,
       format('{:,.2f}', CAST(CAST(payment_amt * try_cast(USD_Rate AS DOUBLE) AS FLOAT) AS DOUBLE))
         AS USD_Value
FROM structured"""

SALES_REPORT_SQL = _with(_CURRENT, _SALES, _ANSWERS, _KEYS, _STRUCTURED) + """
SELECT NFT, token_id, num_sales, username, owner_address, txn_date,
       format('{:,.2f}', payment_amt) AS payment_amt, payment_type, USD_Rate AS usd_rate,
       format('{:,.2f}', payment_amt * try_cast(USD_Rate AS DOUBLE)) AS usd_price
FROM structured"""

PREVIEW_SQL = _with(_CURRENT, _SALES, _ANSWERS, _KEYS, _STRUCTURED) + """
SELECT CAST(row_number() OVER (ORDER BY USD_Value DESC NULLS LAST, NFT, token_id) AS INTEGER)
         AS pos, *
FROM (SELECT *, payment_amt * try_cast(USD_Rate AS DOUBLE) AS USD_Value FROM structured)
ORDER BY USD_Value DESC NULLS LAST, NFT, token_id LIMIT 10"""

RATE_SOURCE_CHECK_SQL = _with(_ANSWERS) + """
, daily AS (
  SELECT CAST(to_timestamp(ts) AT TIME ZONE 'UTC' AS DATE) AS day,
         try_cast(rate AS DOUBLE) AS lookup_rate FROM (
    SELECT ts, requested_at, request_id,
           regexp_extract(body, '"USD"\\s*:\\s*(-?\\d+(?:\\.\\d+)?(?:[eE][+-]?\\d+)?)\\s*[,}]', 1)
             AS rate
    FROM price_requests
    WHERE json_valid(body)
      AND json_type(json_extract(body, '$.ETH.USD')) IN ('DOUBLE', 'UBIGINT', 'BIGINT'))
  WHERE rate <> ''
  QUALIFY row_number() OVER (PARTITION BY CAST(to_timestamp(ts) AT TIME ZONE 'UTC' AS DATE)
                             ORDER BY requested_at DESC, request_id DESC) = 1
), clean AS (
  SELECT quote_time, close FROM eth_usd_hourly WHERE close IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY quote_time ORDER BY received_at DESC) = 1
), feed AS (
  SELECT CAST(quote_time AT TIME ZONE 'UTC' AS DATE) AS day, arg_max(close, quote_time) AS feed_close
  FROM clean GROUP BY 1
)
SELECT d.day, d.lookup_rate, f.feed_close,
       abs(d.lookup_rate - f.feed_close) / f.feed_close AS rel_diff
FROM daily d LEFT JOIN feed f USING (day)"""

BALANCES_EXACT_SQL = _with(_CURRENT, _SALES, _OWNER_KEYS, _NATIVE, _TOKENS) + """
, exact AS (
  SELECT t.k, t.token_key,
         try_cast(t.value AS DECIMAL(38, 0)) AS units, r.decimals
  FROM tokens t JOIN token_registry r USING (token_key)
)
SELECT o.owner_address,
       CASE WHEN length(n.ETH_Balance) <= 38
            THEN try_cast(try_cast(n.ETH_Balance AS HUGEINT) / 1e18 AS DECIMAL(38, 18)) END AS ETH,
       (SELECT try_cast(units / pow(10, decimals) AS DECIMAL(38, 18)) FROM exact e
        WHERE e.k = lower(o.owner_address) AND e.token_key = 'Wrapped_eth') AS WETH,
       (SELECT try_cast(units / pow(10, decimals) AS DECIMAL(38, 18)) FROM exact e
        WHERE e.k = lower(o.owner_address) AND e.token_key = 'Usdc') AS USDC,
       (SELECT try_cast(units / pow(10, decimals) AS DECIMAL(38, 18)) FROM exact e
        WHERE e.k = lower(o.owner_address) AND e.token_key = 'Tether') AS Tether,
       (SELECT try_cast(units / pow(10, decimals) AS DECIMAL(38, 18)) FROM exact e
        WHERE e.k = lower(o.owner_address) AND e.token_key = 'Dai') AS DAI
FROM owner_keys o LEFT JOIN native n ON lower(o.owner_address) = n.k
WHERE o.owner_address IS NOT NULL"""


# Query name -> statement, for the queries stated here.
REFERENCE_SQL = {
    "sales_flatten": SALES_FLATTEN_SQL,
    "asset_listing": ASSET_LISTING_SQL,
    "price_keys": PRICE_KEYS_SQL,
    "usd_rate_lookup": USD_RATE_LOOKUP_SQL,
    "structured_sales": STRUCTURED_SALES_SQL,
    "published_sales": PUBLISHED_SALES_SQL,
    "rate_join_outer": RATE_JOIN_OUTER_SQL,
    "sales_usd_dedupe_rates": SALES_USD_DEDUPE_RATES_SQL,
    "owner_keys": OWNER_KEYS_SQL,
    "owner_collection_pairs": OWNER_COLLECTION_PAIRS_SQL,
    "top_assets_per_collection": TOP_ASSETS_PER_COLLECTION_SQL,
    "null_filter": NULL_FILTER_SQL,
    "row_count": ROW_COUNT_SQL,
    "native_balance_lookup": NATIVE_BALANCE_LOOKUP_SQL,
    "owner_balance_dedup": OWNER_BALANCE_DEDUP_SQL,
    "sale_events": SALE_EVENTS_SQL,
    "daily_active_wallets": DAILY_ACTIVE_WALLETS_SQL,
    "collection_daily_stats": COLLECTION_DAILY_STATS_SQL,
    "payment_token_mix": PAYMENT_TOKEN_MIX_SQL,
    "resale_returns": RESALE_RETURNS_SQL,
    "hourly_rate_series_clean": HOURLY_RATE_SERIES_CLEAN_SQL,
    "lookup_status_report": LOOKUP_STATUS_REPORT_SQL,
    "fetch_coverage": FETCH_COVERAGE_SQL,
    "top_holders": TOP_HOLDERS_SQL,
    "token_balance_lookup": TOKEN_BALANCE_LOOKUP_SQL,
    "native_balance_table": NATIVE_BALANCE_TABLE_SQL,
    "token_balance_table": TOKEN_BALANCE_TABLE_SQL,
    "published_balances": PUBLISHED_BALANCES_SQL,
    "collection_wallets": COLLECTION_WALLETS_SQL,
    "sales_usd_token_aware": SALES_USD_TOKEN_AWARE_SQL,
    "usd_valuation_formatted": USD_VALUATION_FORMATTED_SQL,
    "sales_report": SALES_REPORT_SQL,
    "preview": PREVIEW_SQL,
    "rate_source_check": RATE_SOURCE_CHECK_SQL,
    "balances_exact": BALANCES_EXACT_SQL,
}
