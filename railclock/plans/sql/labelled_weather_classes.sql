-- uses: weather_impact_report
SELECT
    factor,
    bin_lower,
    bin_lower || coalesce(
        ' to ' || lead(bin_lower) OVER (PARTITION BY factor ORDER BY bin_lower), ' and over'
    ) AS bin_label,
    * EXCLUDE (factor, bin_lower),
    (sum(n_trips) OVER (PARTITION BY factor))::BIGINT AS covered_trips
FROM weather_impact_report
