-- uses: named_journeys
SELECT
    dep_hour,
    count(*) AS n_journeys,
    avg(delay) AS mean_delay,
    median(delay) AS median_delay,
    avg((delay >= 5)::INT) AS late_rate_5,
    avg((delay >= 10)::INT) AS late_rate_10,
    avg((delay >= 15)::INT) AS late_rate_15,
    avg((delay >= 30)::INT) AS late_rate_30,
    avg((delay >= 60)::INT) AS late_rate_60,
    count(*) > 100 AS enough_journeys
FROM named_journeys
WHERE starts_with(from_name, 'Paris') AND starts_with(to_name, 'Lyon')
GROUP BY ALL
