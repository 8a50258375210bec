SELECT * FROM texts ANTI JOIN file_documents USING (id)
UNION ALL
SELECT * EXCLUDE (file_id) FROM file_documents
