-- uses: trips
WITH trains AS (SELECT train_number, count(*) AS n FROM trips GROUP BY ALL),
extent AS (
    SELECT min(n) AS lo, greatest(1, ceil((max(n) - min(n)) / 10))::INT AS n_bins
    FROM trains
    HAVING count(*) > 0
),
bins AS (
    SELECT *, lo + 10 * bin_index AS bin_lower, bin_lower + 10 AS bin_upper
    FROM (SELECT *, unnest(range(n_bins))::INT AS bin_index FROM extent)
)
SELECT bin_index, bin_lower, bin_upper, count(n) AS n_train_numbers
FROM bins
LEFT JOIN trains ON n >= bin_lower AND n < bin_upper + (bin_index = n_bins - 1)::INT
GROUP BY ALL
