-- Each lag net of its cohort's floor.
-- uses: indexer_deployment_lag, deployment_lag_floor
SELECT * EXCLUDE (credible_peers),
       CASE WHEN seconds_behind > floor_seconds_behind THEN seconds_behind - floor_seconds_behind
            WHEN credible_peers > 0 THEN 0 END AS seconds_behind_peers
FROM indexer_deployment_lag LEFT JOIN deployment_lag_floor USING (deployment, chain, day)
