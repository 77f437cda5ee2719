-- Listeners per genre and gender with age statistics.
SELECT genre, gender, COUNT(*) AS listeners, COUNT(age) AS with_age, AVG(age) AS mean_age, MIN(age) AS min_age, MAX(age) AS max_age
FROM music_listeners GROUP BY genre, gender
