-- Airports whose region code starts with their country code.
SELECT count(*) AS total, count(*) FILTER (WHERE iso_country = substr(iso_region, 1, 2)) AS matching,
       count(*) - count(*) FILTER (WHERE iso_country = substr(iso_region, 1, 2)) AS failing
FROM airports
