-- uses: regional_trips, hazard_days
WITH spell_ends AS (
    SELECT * FROM hazard_days
    QUALIFY lead(obs_date) OVER (PARTITION BY region_name, hazard ORDER BY obs_date)
        IS DISTINCT FROM obs_date + 1
),
spells AS (
    SELECT
        d.region_name, d.hazard, min(d.obs_date) AS first_date, e.obs_date AS last_date,
        count(*) AS n_days
    FROM hazard_days AS d
    ASOF JOIN spell_ends AS e
        ON d.region_name = e.region_name AND d.hazard = e.hazard AND d.obs_date <= e.obs_date
    GROUP BY ALL
)
SELECT
    spells.*,
    count(dep_order) AS n_trips,
    avg(late_15::INT) AS late_rate_15,
    max(usual.rate) AS usual_rate_15
FROM spells
LEFT JOIN (SELECT region_name, avg(late_15::INT) AS rate FROM regional_trips GROUP BY ALL) AS usual
    ON usual.region_name = spells.region_name
LEFT JOIN regional_trips AS t
    ON t.region_name = spells.region_name AND service_date BETWEEN first_date AND last_date
GROUP BY ALL
