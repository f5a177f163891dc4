SELECT *
FROM salesfact
JOIN productdim USING (productid)
JOIN locationdim USING (locationid)
JOIN timedim USING (timeid)
