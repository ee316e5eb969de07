-- Each page once. Only a good page has a number of documents.
SELECT DISTINCT *,
    CASE WHEN http_status = 200 AND try(json_type(body)) = 'ARRAY'
        THEN try(json_array_length(body))::BIGINT END AS documents
FROM api_pages
WHERE collection IN ('couriers', 'restaurants', 'deliveries')
