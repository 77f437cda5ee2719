-- Requests, double submissions and late arrivals per clock hour of submission.
WITH marked AS (
  SELECT submitted_at, received_at,
         lag(submitted_at) OVER (
           PARTITION BY latitude, longitude, extra_people, accommodates, bathrooms, bedrooms, beds, minimum_nights, ano, mes,
                        n_amenities, host_listings_count, host_is_superhost, instant_bookable, property_type, room_type,
                        cancellation_policy
           ORDER BY submitted_at, request_id) AS before
  FROM quote_requests
)
SELECT date_trunc('hour', submitted_at)::TIMESTAMP AS hour, count(*) AS requests,
       count(*) FILTER (submitted_at - before <= INTERVAL 10 SECONDS) AS doubles,
       count(*) FILTER (received_at - submitted_at >= INTERVAL 1 HOUR) AS late
FROM marked GROUP BY 1
