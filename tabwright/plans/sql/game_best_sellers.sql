-- The ten best-selling game titles worldwide.
SELECT ROW_NUMBER() OVER (ORDER BY global_sales DESC NULLS LAST, game_id)::INTEGER AS rank, game_id, name, platform, publisher, global_sales
FROM game_sales ORDER BY rank LIMIT 10
