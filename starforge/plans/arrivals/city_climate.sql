-- Mean temperature and uncertainty per city and location.
SELECT City AS city, Country AS country, Latitude AS latitude, Longitude AS longitude,
         avg(TRY_CAST(AverageTemperature AS FLOAT)) AS average_temperature,
         avg(TRY_CAST(AverageTemperatureUncertainty AS FLOAT)) AS average_uncertainty
  FROM city_temperatures WHERE AverageTemperature IS NOT NULL
  GROUP BY City, Country, Latitude, Longitude
