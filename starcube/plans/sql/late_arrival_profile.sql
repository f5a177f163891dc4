SELECT shop, count(*) AS records, count(*) FILTER (lag < 0) AS future_dated,
       count(*) FILTER (lag = 0) AS same_day, count(*) FILTER (lag BETWEEN 1 AND 7) AS within_week,
       count(*) FILTER (lag > 7) AS later, max(lag)::INTEGER AS max_lag,
       coalesce(sum(profit) FILTER (last_day(day) < received_at::DATE), 0)::DOUBLE
           AS closed_month_profit
FROM (SELECT *, received_at::DATE - day AS lag FROM sales)
GROUP BY shop
