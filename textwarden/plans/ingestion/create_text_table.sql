SELECT * EXCLUDE (file_id) FROM file_documents
