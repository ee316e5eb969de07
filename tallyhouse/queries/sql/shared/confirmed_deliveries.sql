-- The confirmed, keyed delivery documents.
SELECT * FROM source_documents WHERE collection = 'deliveries' AND confirmed AND keyed
