WITH nodes AS (
    SELECT year, (4 - bit_count(grouping(category, family, class, article)))::INTEGER AS depth,
           category, family, class, article, sum(profit) AS amount
    FROM star
    GROUP BY year, category, ROLLUP (family, class, article)
)
SELECT year, depth, category, family, class, article, amount::DOUBLE AS profit,
       amount::DOUBLE / nullif(sum(amount) OVER siblings, 0)::DOUBLE AS share_of_parent,
       (rank() OVER (siblings ORDER BY amount DESC))::INTEGER AS sibling_rank
FROM nodes
WINDOW siblings AS (PARTITION BY year, if(depth > 1, category, NULL), if(depth > 2, family, NULL),
                                 if(depth > 3, class, NULL))
