SELECT s.shopid, s.name AS shop, proper.regionid AS proper_regionid,
       legacy.regionid AS legacy_regionid,
       CASE WHEN proper.regionid IS NULL AND legacy.regionid IS NULL THEN 'unplaced'
            WHEN proper.regionid IS NULL THEN 'gained'
            WHEN legacy.regionid IS NULL THEN 'lost'
            WHEN proper.regionid = legacy.regionid THEN 'same' ELSE 'misplaced' END AS status,
       (SELECT count(*) FROM feed_rows f WHERE f.shop = s.name) AS feed_records
FROM shopid s
LEFT JOIN stadtid c ON c.stadtid = s.stadtid
LEFT JOIN regionid proper ON proper.regionid = c.regionid
LEFT JOIN regionid legacy ON legacy.regionid = c.stadtid
