-- uses: basket_lines, basket_pair_affinity
WITH RECURSIVE products AS (SELECT sku, count(*) AS baskets FROM basket_lines GROUP BY sku),
links AS (
    SELECT unnest([sku_a, sku_b]) AS sku, unnest([sku_b, sku_a]) AS partner
    FROM basket_pair_affinity
    WHERE 20 * baskets_both >= baskets_a + baskets_b - baskets_both
),
reach (sku, member) AS (
    SELECT sku, sku FROM products
    UNION
    SELECT reach.sku, partner FROM reach JOIN links ON links.sku = reach.member
)
SELECT sku, baskets, family, count(*) OVER (PARTITION BY family) AS family_size
FROM products
JOIN (SELECT sku, min(member) AS family FROM reach GROUP BY sku) USING (sku)
