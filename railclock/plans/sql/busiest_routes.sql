-- uses: scoped_routes
SELECT
    scope,
    route,
    row_number() OVER (PARTITION BY scope ORDER BY n_trips DESC, route)::INT AS sort_order,
    * EXCLUDE (scope, route)
FROM scoped_routes
QUALIFY sort_order <= 10
