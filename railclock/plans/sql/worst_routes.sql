-- uses: scoped_routes
SELECT
    scope,
    route,
    row_number() OVER (PARTITION BY scope ORDER BY late_rate_60 DESC, route)::INT AS sort_order,
    * EXCLUDE (scope, route)
FROM scoped_routes
WHERE n_trips > 100
QUALIFY sort_order <= 10
