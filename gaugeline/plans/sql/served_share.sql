-- Each allocation's share of its deployment's gateway queries.
-- uses: allocation_daily, deployment_daily
SELECT indexer, deployment, chain, gateway, day, a.query_count,
       d.query_count AS deployment_queries, a.query_count / nullif(d.query_count, 0) AS served_share
FROM allocation_daily a LEFT JOIN deployment_daily d USING (deployment, chain, gateway, day)
