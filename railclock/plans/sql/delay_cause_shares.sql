WITH months AS (
    SELECT
        month_start,
        coalesce(sum(run), 0)::BIGINT AS trains_run,
        coalesce(sum(late_arrivals), 0)::BIGINT AS trains_late,
        coalesce(sum(pct_external * run), 0) / nullif(trains_run, 0) AS share_external,
        coalesce(sum(pct_infrastructure * run), 0) / nullif(trains_run, 0) AS share_infrastructure,
        coalesce(sum(pct_traffic * run), 0) / nullif(trains_run, 0) AS share_traffic,
        coalesce(sum(pct_rolling_stock * run), 0) / nullif(trains_run, 0) AS share_rolling_stock,
        coalesce(sum(pct_station * run), 0) / nullif(trains_run, 0) AS share_station,
        coalesce(sum(pct_passengers * run), 0) / nullif(trains_run, 0) AS share_passengers
    FROM (SELECT *, planned - cancelled AS run FROM regularity WHERE month_start IS NOT NULL)
    GROUP BY month_start
)
SELECT
    *,
    share_external + share_infrastructure + share_traffic
        + share_rolling_stock + share_station + share_passengers AS share_total,
    share_external * trains_late / trains_run AS points_external,
    share_infrastructure * trains_late / trains_run AS points_infrastructure,
    share_traffic * trains_late / trains_run AS points_traffic,
    share_rolling_stock * trains_late / trains_run AS points_rolling_stock,
    share_station * trains_late / trains_run AS points_station,
    share_passengers * trains_late / trains_run AS points_passengers
FROM months
