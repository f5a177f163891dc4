WITH RECURSIVE facts AS (
    SELECT land, [region, state, shop] AS place, [category, family, class, article] AS product,
           if(year = (SELECT max(year) FROM star), profit, -profit) AS change
    FROM star
    WHERE year >= (SELECT max(year) - 1 FROM star)
), trail AS (
    SELECT DISTINCT land, 0 AS step, []::VARCHAR[] AS places, []::VARCHAR[] AS products,
           '' AS level, '' AS member, 0::DECIMAL(38, 2) AS change
    FROM facts
    UNION ALL
    SELECT land, step + 1, if(side = 1, places || [candidate], places),
           if(side = 2, products || [candidate], products),
           if(side = 1, ['region', 'state', 'shop'][len(places) + 1],
              ['category', 'family', 'class', 'article'][len(products) + 1]),
           candidate, sum(change)
    FROM (SELECT land, step, places, products, f.change, unnest([1, 2]) AS side,
                 unnest([place[len(places) + 1], product[len(products) + 1]]) AS candidate
          FROM trail JOIN facts f USING (land)
          WHERE place[:len(places)] = places AND product[:len(products)] = products)
    WHERE candidate IS NOT NULL
    GROUP BY land, step, places, products, side, candidate
    QUALIFY row_number() OVER (PARTITION BY land ORDER BY abs(sum(change)) DESC, side, candidate) = 1
)
SELECT land, step, level, member, change::DOUBLE AS profit_change FROM trail WHERE step > 0
