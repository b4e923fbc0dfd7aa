-- uses: trips
SELECT
    month,
    avg(late_5::INT) FILTER (file_year = 2019) AS late_5_2019,
    avg(late_5::INT) FILTER (file_year = 2020) AS late_5_2020,
    avg(late_5::INT) FILTER (file_year = 2021) AS late_5_2021,
    avg(late_5::INT) FILTER (file_year = 2022) AS late_5_2022,
    avg(late_5::INT) FILTER (file_year = 2023) AS late_5_2023,
    avg(late_5::INT) FILTER (file_year = 2024) AS late_5_2024,
    avg(late_15::INT) FILTER (file_year = 2022) AS late_15_2022,
    avg(late_15::INT) FILTER (file_year = 2023) AS late_15_2023,
    avg(late_15::INT) FILTER (file_year = 2024) AS late_15_2024
FROM trips
WHERE file_year BETWEEN 2019 AND 2024
GROUP BY ALL
