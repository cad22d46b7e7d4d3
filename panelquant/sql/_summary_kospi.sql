-- needs: _period_returns_kospi
WITH c AS (
    SELECT *, product(1 + period_return) OVER (PARTITION BY name ORDER BY period_start
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS cum
    FROM _period_returns_kospi
), p AS (
    SELECT *, greatest(0.0, max(cum) OVER (PARTITION BY name ORDER BY period_start
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS peak
    FROM c
)
SELECT name, arg_max(cum, period_start) AS final_cum_return, min((cum - peak) / (peak + 1)) AS mdd,
       avg(period_return) AS avg_period_return, stddev_samp(period_return) AS stddev_period_return,
       CASE WHEN stddev_samp(period_return) > 0
            THEN avg(period_return) / stddev_samp(period_return) END AS sharpe_ratio
FROM p GROUP BY name
