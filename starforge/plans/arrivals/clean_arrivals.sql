-- Records with a travel mode, dates converted.
SELECT "cicid", "i94yr", "i94mon", "i94cit", "i94res", "i94port", CAST(DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INTEGER) AS DATE) AS arrdate, "i94mode", "i94addr", CAST(DATE '1960-01-01' + TRY_CAST(trunc(depdate) AS INTEGER) AS DATE) AS depdate, "i94bir", "i94visa", "count", CAST(try_strptime(dtadfile, '%Y%m%d') AS DATE) AS dtadfile, "visapost", "occup", "entdepa", "entdepd", "entdepu", "matflag", "biryear", CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) AS dtaddto, "gender", "insnum", "airline", "admnum", "fltno", "visatype"
FROM arrivals WHERE i94mode IS NOT NULL
