-- What a retry makes of each posted document that the store lacks.
-- uses: unresolved_postings, integrity, intact_fit
SELECT DISTINCT topic, block_number, cid,
       CASE WHEN status IS DISTINCT FROM 'verified' THEN coalesce(status, 'unfetched')
            WHEN fit.reason IS NOT NULL THEN 'refused'
            ELSE 'resolved' END AS outcome,
       if(outcome = 'resolved', elements, 0) AS row_count
FROM unresolved_postings
LEFT JOIN integrity USING (cid)
LEFT JOIN intact_fit fit USING (topic, cid)
WHERE cid IS NOT NULL
