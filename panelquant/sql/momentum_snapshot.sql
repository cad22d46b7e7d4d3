-- needs: price_snapshots_asof
WITH g AS (
    SELECT stock_code,
           max(close_price) FILTER (WHERE snapshot_type = '1m_ago') AS price_1m_ago,
           max(close_price) FILTER (WHERE snapshot_type = '12m_ago') AS price_12m_ago,
           max(listed_share_count) FILTER (WHERE snapshot_type = '12m_ago') AS share_count_12m_ago
    FROM price_snapshots_asof WHERE snapshot_type IN ('1m_ago', '12m_ago') GROUP BY stock_code
)
SELECT *, CASE WHEN price_12m_ago > 0 AND price_1m_ago IS NOT NULL
               THEN round((price_1m_ago - price_12m_ago) / price_12m_ago * 100, 2) END AS momentum
FROM g
