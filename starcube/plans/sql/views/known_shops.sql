SELECT s.name AS shop, s.shopid, r.land, r.name AS region, c.name AS state,
       count(*) OVER (PARTITION BY s.name) AS candidates,
       coalesce(length(s.name) <= 255 AND length(c.name) <= 255
                AND length(r.name) <= 255 AND length(r.land) <= 255, false) AS sound
FROM shopid s
JOIN stadtid c ON c.stadtid = s.stadtid
JOIN regionid r ON r.regionid = c.regionid
WHERE s.name IS NOT NULL
QUALIFY s.shopid = max(s.shopid) OVER (PARTITION BY s.name)
