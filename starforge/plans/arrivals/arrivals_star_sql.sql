-- Visitors by air per destination state, with the residents of its listed cities.
WITH f AS (
-- The sixteen-column arrival fact.
WITH clean AS (SELECT "cicid", "i94yr", "i94mon", "i94cit", "i94res", "i94port", CAST(DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INTEGER) AS DATE) AS arrdate, "i94mode", "i94addr", CAST(DATE '1960-01-01' + TRY_CAST(trunc(depdate) AS INTEGER) AS DATE) AS depdate, "i94bir", "i94visa", "count", CAST(try_strptime(dtadfile, '%Y%m%d') AS DATE) AS dtadfile, "visapost", "occup", "entdepa", "entdepd", "entdepu", "matflag", "biryear", CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) AS dtaddto, "gender", "insnum", "airline", "admnum", "fltno", "visatype"
FROM arrivals WHERE i94mode IS NOT NULL)
SELECT TRY_CAST(trunc(TRY_CAST(cicid AS DOUBLE)) AS BIGINT) AS cicid, arrdate AS arrival_date, depdate AS departure_date, i94addr AS us_address,
       TRY_CAST(trunc(TRY_CAST(i94res AS DOUBLE)) AS INTEGER) AS resident_country, TRY_CAST(trunc(TRY_CAST(i94cit AS DOUBLE)) AS INTEGER) AS resident_city, TRY_CAST(trunc(TRY_CAST(i94mode AS DOUBLE)) AS INTEGER) AS travel_mode,
       i94port AS port, TRY_CAST(trunc(TRY_CAST(i94visa AS DOUBLE)) AS INTEGER) AS visa_code, TRY_CAST(trunc(TRY_CAST(i94bir AS DOUBLE)) AS INTEGER) AS age, visatype AS visa_type,
       biryear AS birth_year, gender, TRY_CAST(trunc(TRY_CAST(admnum AS DOUBLE)) AS BIGINT) AS admission_number, airline, fltno AS flight_number
FROM clean
),
v AS (SELECT us_address AS state_code, count(*) AS visitors, avg(age) AS mean_age FROM f WHERE travel_mode = 1 GROUP BY us_address),
c AS (
  SELECT state_code, state, city, max(CAST(trunc(CAST(total_population AS DOUBLE)) AS BIGINT)) AS residents,
         max(CAST(trunc(CAST(foreign_born AS DOUBLE)) AS BIGINT)) AS foreign_born
  FROM city_demographics GROUP BY ALL),
h AS (SELECT state_code, CAST(sum(residents) AS BIGINT) AS residents, CAST(sum(foreign_born) AS BIGINT) AS foreign_born FROM c GROUP BY state_code)
SELECT v.state_code, visitors, mean_age, residents, foreign_born FROM v LEFT JOIN h ON v.state_code = h.state_code
