-- Cities with more than five demographic rows.
SELECT state, city, count(*) AS row_count FROM city_demographics GROUP BY state, city HAVING count(*) > 5
