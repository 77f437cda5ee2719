-- Every listing row and column, as stored.
SELECT * FROM listings
