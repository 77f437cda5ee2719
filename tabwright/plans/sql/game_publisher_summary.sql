-- Titles, distinct platforms and total sales per publisher, ranked by titles.
SELECT publisher, COUNT(*) AS titles, COUNT(DISTINCT platform) AS platforms, SUM(global_sales) AS sales_sum,
       ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, encode(publisher))::INTEGER AS rank
FROM game_sales WHERE publisher IS NOT NULL GROUP BY publisher
