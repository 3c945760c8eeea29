-- Where the number of stored buckets disagrees with the facts.
-- uses: day_resolution, counted_buckets
SELECT feed, day, topic, 'stored buckets differ from the typed rows' AS differs,
       ifnull(max(claimed), 0) AS buckets_stored, count(bucket_start) AS typed_buckets
FROM (
    SELECT feed, day, topic, buckets_stored AS claimed FROM day_resolution
    UNION ALL BY NAME
    SELECT * FROM counted_buckets
)
GROUP BY 1, 2, 3
HAVING buckets_stored <> typed_buckets
