-- uses: trips
SELECT
    weekday,
    dep_hour,
    count(*) AS n_trips,
    count(*) FILTER (late_5) AS n_late_5,
    if(n_trips >= 400, avg(late_5::INT), NULL) AS late_rate_5,
    if(n_trips >= 400, avg(late_10::INT), NULL) AS late_rate_10,
    if(n_trips >= 400, avg(late_15::INT), NULL) AS late_rate_15,
    if(n_trips >= 400, avg(late_30::INT), NULL) AS late_rate_30,
    if(n_trips >= 400, avg(late_60::INT), NULL) AS late_rate_60
FROM trips
GROUP BY weekday, dep_hour
