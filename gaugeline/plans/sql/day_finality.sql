-- The same, with whether the day is final.
-- uses: day_resolution
SELECT *, (buckets_posted, buckets_stored, unresolved_documents) = (288, 288, 0) AS is_final
FROM day_resolution
