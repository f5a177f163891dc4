SELECT row_id,
       (SELECT max(productid) FROM productdim d WHERE d.article = p.article) AS productid,
       (SELECT max(locationid) FROM locationdim d WHERE d.shop = p.shop) AS locationid,
       (SELECT max(timeid) FROM timedim d WHERE d.day = p.day) AS timeid,
       EXISTS (FROM productdim d WHERE d.article = p.article)
           AND EXISTS (FROM locationdim d WHERE d.shop = p.shop)
           AND EXISTS (FROM timedim d WHERE d.day = p.day) AS resolved
FROM parsed p
