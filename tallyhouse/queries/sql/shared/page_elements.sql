-- The elements of all good pages.
SELECT collection, poll_id, page_offset, element.key::INTEGER AS doc_position, polled_at,
    element.value::VARCHAR AS document
FROM (SELECT * FROM landed_pages WHERE documents > 0), json_each(body) AS element
