-- Where freshness disagrees with the facts.
-- uses: feed_freshness, counted_buckets
SELECT feed, topic, 'freshness differs from the typed rows' AS differs,
       newest_bucket_start, max(bucket_start) AS typed_newest_bucket_start,
       buckets, count(bucket_start) AS typed_buckets
FROM feed_freshness LEFT JOIN counted_buckets USING (feed, topic)
GROUP BY feed, topic, newest_bucket_start, buckets
HAVING (newest_bucket_start, buckets) IS DISTINCT FROM (typed_newest_bucket_start, typed_buckets)
