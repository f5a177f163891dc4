SELECT class, count(*) AS observations,
       CASE WHEN var_pop(x) < 1e-12 THEN NULL WHEN count(DISTINCT salesunit) = 1 THEN 0
            ELSE regr_slope(y, x) END AS elasticity,
       CASE WHEN var_pop(x) >= 1e-12 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN var_pop(x) >= 1e-12 AND count(DISTINCT salesunit) > 1
            THEN regr_r2(y, x) END AS r_squared
FROM (SELECT class, salesunit, ln(profit::DOUBLE / salesunit / price::DOUBLE) AS x, ln(salesunit) AS y
      FROM star
      WHERE salesunit > 0 AND profit > 0 AND price > 0)
GROUP BY class
HAVING count(*) >= 30
