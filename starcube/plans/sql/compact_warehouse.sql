SELECT p.survivor AS productid, l.survivor AS locationid, t.survivor AS timeid,
       sum(salesunit)::BIGINT AS salesunit, sum(profit)::DOUBLE AS profit, count(*) AS source_rows
FROM salesfact
JOIN (SELECT productid,
             min(productid) OVER (PARTITION BY category, family, class, price, article) AS survivor
      FROM productdim) p USING (productid)
JOIN (SELECT locationid, min(locationid) OVER (PARTITION BY land, region, state, shop) AS survivor
      FROM locationdim) l USING (locationid)
JOIN (SELECT timeid, min(timeid) OVER (PARTITION BY day, month, year, quarter) AS survivor
      FROM timedim) t USING (timeid)
GROUP BY p.survivor, l.survivor, t.survivor
